-- uses: fold_examples
SELECT
    target, horizon, fold, test_from,
    count(*) AS train_rows,
    count(*) FILTER (season + horizon > test_from) AS lookahead_rows,
    count(*) FILTER (season + horizon > test_from AND imputed) AS lookahead_imputed,
    lookahead_rows / train_rows AS lookahead_share
FROM fold_examples
WHERE trains
GROUP BY target, horizon, fold, test_from
