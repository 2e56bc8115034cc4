-- Coded values outside their accepted sets.
SELECT 'stage_sales' AS table_name, 'sales_quality_code' AS column_name, sales_quality_code AS value, CAST(count(*) AS BIGINT) AS n
FROM stage_sales WHERE sales_quality_code NOT IN ('VALID', 'MISSING', 'NEGATIVE', 'ZERO') GROUP BY 3
UNION ALL
SELECT 'store_regions', 'region_name', region_name, count(*) FROM store_regions
WHERE region_name NOT IN ('Harbourside', 'Northfield', 'Eastvale', 'Westbrook', 'Southmoor', 'Highlands',
                          'Riverlands', 'Lakeshore', 'Midplains', 'Coastline', 'Redhill', 'Stonebridge') GROUP BY 3
UNION ALL
SELECT 'sales_anomalies', 'anomaly_type', anomaly_type, count(*) FROM sales_anomalies
WHERE anomaly_type NOT IN ('Positive Anomaly (Spike)', 'Negative Anomaly (Drop)', 'Normal') GROUP BY 3
UNION ALL
SELECT 'fuel_response', 'economic_trend_type', economic_trend_type, count(*) FROM fuel_response
WHERE economic_trend_type NOT IN ('Counter-Cyclical (Resilient)', 'Pro-Cyclical (Vulnerable)', 'Normal / Neutral') GROUP BY 3
UNION ALL
SELECT 'fuel_response', 'fuel_spike_bucket', fuel_spike_bucket, count(*) FROM fuel_response
WHERE fuel_spike_bucket NOT IN ('>10%', '5-10%', '<=5%') GROUP BY 3
