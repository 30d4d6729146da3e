-- Each run's backtest error per target and horizon. Of repeated entries the last counts.
WITH reports AS (
    SELECT run_id, unnest(['impact', 'actual']) AS target, unnest([cv_mae, cv_mae_actual]) AS report FROM stored_runs
)
SELECT run_id, target, entry.horizon, if(isnan(entry.cv_mae), NULL, entry.cv_mae) AS error
FROM (SELECT run_id, target, unnest(report) AS entry, generate_subscripts(report, 1) AS place FROM reports)
QUALIFY row_number() OVER (PARTITION BY run_id, target, entry.horizon ORDER BY place DESC) = 1
