-- uses: fold_examples, panel_ratings
WITH with_means AS (
    SELECT e.*, now_value, sum(weight * label) OVER model / sum(weight) OVER model AS mean
    FROM fold_examples e
    JOIN panel_ratings r ON r.player_id = e.player_id AND r.season = e.season AND r.rating = e.target
    WINDOW model AS (PARTITION BY target, horizon, fold)
),
scored AS (
    SELECT *, unnest(['mean', 'no_change']) AS method, unnest([mean, coalesce(now_value, mean)]) AS forecast
    FROM with_means
),
errors AS (
    SELECT
        target, horizon, method, fold,
        avg(abs(label - forecast)) FILTER (trains) AS train_error,
        avg(abs(label - forecast)) FILTER (NOT trains) AS test_error
    FROM scored
    GROUP BY ALL
),
expected AS (
    SELECT *, unnest(['mean', 'no_change']) AS method
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM (SELECT unnest(['impact', 'actual']) AS target))
)
SELECT
    target, horizon, method,
    count(fold)::INT AS folds, avg(train_error) AS train_mae, avg(test_error) AS cv_mae, cv_mae - train_mae AS gap
FROM expected
LEFT JOIN errors USING (target, horizon, method)
GROUP BY target, horizon, method
