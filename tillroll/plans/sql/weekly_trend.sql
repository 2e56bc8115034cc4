-- Valid network sales per date with holiday and trading-peak flags.
SELECT f.partition_date, sum(f.weekly_sales_amount_vnd) AS total_weekly_sales,
       CAST(max(CAST(f.is_holiday_week AS INTEGER)) AS BIGINT) AS source_flagged_holiday,
       CAST(max(CAST(c.is_trading_peak_week AS INTEGER)) AS BIGINT) AS is_trading_peak_week
FROM sales_fact f JOIN trading_calendar c ON c.date_id = f.partition_date
WHERE NOT f.is_invalid_sales GROUP BY f.partition_date
