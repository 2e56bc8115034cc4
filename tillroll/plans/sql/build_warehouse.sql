-- Row count of every built table.
SELECT 'stage_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stage_sales
UNION ALL
SELECT 'store_versions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM store_versions
UNION ALL
SELECT 'trading_calendar' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM trading_calendar
UNION ALL
SELECT 'sales_fact' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_fact
UNION ALL
SELECT 'monthly_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM monthly_sales
UNION ALL
SELECT 'monthly_growth' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM monthly_growth
UNION ALL
SELECT 'sales_anomalies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_anomalies
UNION ALL
SELECT 'comeback_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM comeback_events
UNION ALL
SELECT 'fuel_response' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fuel_response
UNION ALL
SELECT 'unemployment_resilience' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM unemployment_resilience
