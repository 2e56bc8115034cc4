-- Each week's sales against the mean week.
WITH m AS (SELECT avg(total_weekly_sales) AS mean_week FROM weekly_trend)
SELECT partition_date, total_weekly_sales, source_flagged_holiday, is_trading_peak_week,
       total_weekly_sales / NULLIF(mean_week, 0) AS uplift,
       CASE WHEN source_flagged_holiday = 0 AND total_weekly_sales / NULLIF(mean_week, 0) >= 1.25 THEN 'unflagged peak'
            WHEN source_flagged_holiday = 1 AND total_weekly_sales / NULLIF(mean_week, 0) < 1 THEN 'flagged low'
            ELSE 'consistent' END AS verdict
FROM weekly_trend, m
