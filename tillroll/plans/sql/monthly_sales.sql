-- Network monthly rollup of valid sales, marking partly covered months.
WITH v AS (
    SELECT * FROM sales_fact WHERE NOT is_invalid_sales AND partition_date IS NOT NULL
), b AS (
    SELECT min(partition_date) AS feed_start, max(partition_date) AS feed_end FROM v
), m AS (
    SELECT date_trunc('month', partition_date)::DATE AS month_start,
           sum(weekly_sales_amount_vnd) AS total_monthly_sales,
           count(DISTINCT partition_date) AS weeks_in_month,
           count(DISTINCT store_id) AS active_stores
    FROM v GROUP BY 1
)
SELECT CAST(year(month_start) AS BIGINT) AS year_num, CAST(month(month_start) AS BIGINT) AS month_num,
       strftime(month_start, '%Y-%m') AS year_month, total_monthly_sales,
       CAST(weeks_in_month AS BIGINT) AS weeks_in_month, CAST(active_stores AS BIGINT) AS active_stores,
       total_monthly_sales / weeks_in_month AS avg_weekly_sales_in_month,
       (month_start = date_trunc('month', b.feed_start)::DATE AND b.feed_start > month_start)
         OR (last_day(month_start) > b.feed_end) AS is_partial_month
FROM m CROSS JOIN b
