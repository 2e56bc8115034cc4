-- Calendar months outside 1-12 and monthly week counts outside 4-5.
SELECT 'trading_calendar' AS table_name, year_month, 'month_num' AS column_name, month_num AS value
FROM trading_calendar WHERE month_num NOT BETWEEN 1 AND 12
UNION ALL
SELECT 'monthly_sales', year_month, 'weeks_in_month', weeks_in_month FROM monthly_sales
WHERE weeks_in_month NOT BETWEEN 4 AND 5
