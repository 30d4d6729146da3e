-- The baseline that language_model_scores returns for each document, in DuckDB's dialect. A space is the end token.
WITH tokens AS MATERIALIZED (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM (
        SELECT row_number() OVER () AS row_no, doc_id, text, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
