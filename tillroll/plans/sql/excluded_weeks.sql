-- Invalid rows per store.
SELECT store_id, CAST(count(*) AS BIGINT) AS excluded_weeks FROM stage_sales WHERE is_invalid_sales GROUP BY 1
