-- One-row summary of valid sales.
SELECT sum(weekly_sales_amount_vnd) AS total_sales, CAST(count(DISTINCT store_id) AS BIGINT) AS unique_stores,
       CAST(count(DISTINCT partition_date) AS BIGINT) AS total_weeks, avg(weekly_sales_amount_vnd) AS avg_weekly_sales_per_store,
       min(partition_date) AS first_week, max(partition_date) AS last_week
FROM sales_fact WHERE NOT is_invalid_sales
