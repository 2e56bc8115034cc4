-- Store month-over-month growth against the previous observed month.
WITH sm AS (
    SELECT store_id, CAST(year(partition_date) AS BIGINT) AS year_num, CAST(month(partition_date) AS BIGINT) AS month_num,
           sum(weekly_sales_amount_vnd) AS total_monthly_sales,
           CAST(count(DISTINCT partition_date) AS BIGINT) AS weeks_in_month
    FROM sales_fact
    WHERE NOT is_invalid_sales AND partition_date IN (SELECT date_id FROM trading_calendar)
    GROUP BY ALL
), p AS (
    SELECT *,
        lag(total_monthly_sales) OVER w AS prev_month_sales,
        lag(weeks_in_month) OVER w AS prev_weeks_in_month,
        lag(year_num) OVER w AS prev_year, lag(month_num) OVER w AS prev_month
    FROM sm WINDOW w AS (PARTITION BY store_id ORDER BY year_num, month_num)
)
SELECT p.store_id, p.year_num, p.month_num, printf('%04d-%02d', p.year_num, p.month_num) AS year_month,
       p.total_monthly_sales, p.prev_month_sales, p.weeks_in_month, p.prev_weeks_in_month,
       p.total_monthly_sales - p.prev_month_sales AS sales_growth_abs,
       (p.total_monthly_sales - p.prev_month_sales) / NULLIF(p.prev_month_sales, 0) AS sales_growth_pct,
       p.weeks_in_month = p.prev_weeks_in_month AND NOT COALESCE(a.is_partial_month, TRUE)
         AND NOT COALESCE(b.is_partial_month, TRUE) AS is_comparable,
       (p.total_monthly_sales / p.weeks_in_month - p.prev_month_sales / NULLIF(p.prev_weeks_in_month, 0))
         / NULLIF(p.prev_month_sales / NULLIF(p.prev_weeks_in_month, 0), 0) AS avg_weekly_growth_pct
FROM p
LEFT JOIN monthly_sales a ON a.year_num = p.year_num AND a.month_num = p.month_num
LEFT JOIN monthly_sales b ON b.year_num = p.prev_year AND b.month_num = p.prev_month
WHERE p.prev_year IS NOT NULL
