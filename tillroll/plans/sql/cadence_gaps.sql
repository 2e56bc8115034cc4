-- Fridays inside each store's span with no row.
WITH k AS (SELECT * FROM stage_sales WHERE store_id IS NOT NULL AND partition_date IS NOT NULL),
spans AS (SELECT store_id, min(partition_date) AS lo, max(partition_date) AS hi FROM k GROUP BY 1),
fridays AS (
    SELECT store_id, CAST(d AS DATE) AS missing_date
    FROM spans, range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    WHERE dayofweek(d) = 5
)
SELECT f.store_id, f.missing_date FROM fridays f
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.store_id = f.store_id AND k.partition_date = f.missing_date)
