-- Negative anomalies with that store-week's latest weather.
SELECT a.store_id, a.partition_date, a.z_score, w.mean_temp_c, w.rain_mm, w.severe_days
FROM sales_anomalies a LEFT JOIN latest_weather w ON w.store_id = a.store_id AND w.week_ending = a.partition_date
WHERE a.anomaly_type = 'Negative Anomaly (Drop)'
