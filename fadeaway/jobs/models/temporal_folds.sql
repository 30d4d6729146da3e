-- uses: fold_examples
SELECT
    target, horizon, fold, min(season) AS train_from, train_to, test_from, test_to,
    count(*) FILTER (trains) AS train_rows,
    count(*) FILTER (NOT trains) AS test_rows,
    sum(weight) AS train_weight
FROM fold_examples
GROUP BY ALL
