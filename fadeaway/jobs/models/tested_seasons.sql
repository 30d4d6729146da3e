-- The fold that tests each season.
-- uses: training_examples
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY target, horizon ORDER BY season) - 1 AS place,
        greatest(5, count(*) OVER (PARTITION BY target, horizon) // 3) AS warm_up
    FROM (SELECT DISTINCT target, horizon, season FROM training_examples)
)
SELECT target, horizon, season, ((place - warm_up) // 2)::INT AS fold FROM numbered WHERE place >= warm_up
