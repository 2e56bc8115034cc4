-- Headline network figures.
SELECT CAST(count(DISTINCT store_id) AS BIGINT) AS stores, CAST(count(DISTINCT partition_date) AS BIGINT) AS weeks,
       round(sum(weekly_sales_amount_vnd) / 1e9, 2) AS total_sales_bn,
       round(avg(weekly_sales_amount_vnd), 0) AS avg_weekly_sales_per_store
FROM stage_sales WHERE NOT is_invalid_sales
