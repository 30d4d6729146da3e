-- uses: view_rows
SELECT
    * EXCLUDE (is_current),
    if(now_value IS NULL, NULL, rank() OVER (PARTITION BY run_id, target ORDER BY now_value DESC NULLS LAST))
        AS league_rank
FROM view_rows
WHERE is_current
