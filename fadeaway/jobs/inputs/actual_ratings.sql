SELECT
    player_id, season,
    if(isnan(tot), NULL, tot) AS actual_now,
    if(isnan(off), NULL, off) AS o_actual,
    if(isnan(def), NULL, def) AS d_actual
FROM actual_exports
WHERE seasontype = 2 AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY row_id) = 1
