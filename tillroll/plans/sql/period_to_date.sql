-- Month-to-date and year-to-date valid sales as of 2025-10-17.
SELECT DATE '2025-10-17' AS as_of,
       COALESCE(sum(weekly_sales_amount_vnd) FILTER (WHERE partition_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-17'), 0.0) AS mtd_sales,
       CAST(count(DISTINCT partition_date) FILTER (WHERE partition_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-17') AS BIGINT) AS mtd_weeks,
       COALESCE(sum(weekly_sales_amount_vnd) FILTER (WHERE partition_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-17'), 0.0) AS ytd_sales,
       CAST(count(DISTINCT partition_date) FILTER (WHERE partition_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-17') AS BIGINT) AS ytd_weeks
FROM sales_fact WHERE NOT is_invalid_sales AND partition_date IS NOT NULL
