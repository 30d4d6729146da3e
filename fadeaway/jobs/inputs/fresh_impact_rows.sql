-- The exported impact rows that are not stale and have a player.
SELECT
    row_id, player_id, season,
    if(isnan(o_impact), NULL, o_impact) AS o_impact,
    if(isnan(d_impact), NULL, d_impact) AS d_impact,
    if(isnan(impact), NULL, impact) AS impact,
    if(isnan(p_usg), NULL, p_usg) AS p_usg,
    ('0' || regexp_extract(file_name, '\(([0-9]+)\)', 1))::BIGINT AS file_number
FROM impact_exports
WHERE file_number >= 2 AND player_id IS NOT NULL
