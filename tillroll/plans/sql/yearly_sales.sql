-- Per calendar year: weeks, total in millions, mean per store-week.
SELECT CAST(year(partition_date) AS BIGINT) AS yr, CAST(count(DISTINCT partition_date) AS BIGINT) AS weeks,
       round(sum(weekly_sales_amount_vnd) / 1e6, 1) AS total_mn, round(avg(weekly_sales_amount_vnd), 0) AS avg_per_store_week
FROM stage_sales WHERE NOT is_invalid_sales GROUP BY 1
