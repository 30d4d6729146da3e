-- uses: clean_forecasts
SELECT *
FROM clean_forecasts
WHERE run_id = (
    SELECT arg_max(run_id, (built_at, run_id)) FROM stored_runs WHERE run_id IN (SELECT run_id FROM stored_forecasts)
)
