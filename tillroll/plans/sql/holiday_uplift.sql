-- Valid store-weeks and mean sales by holiday flag.
SELECT is_holiday_week, CAST(count(*) AS BIGINT) AS store_weeks, round(avg(weekly_sales_amount_vnd), 0) AS avg_sales
FROM stage_sales WHERE NOT is_invalid_sales GROUP BY 1
