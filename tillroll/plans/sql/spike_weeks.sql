-- Per date, over spikes: stores, mean and max z, holiday flag.
SELECT partition_date, CAST(count(*) AS BIGINT) AS stores_flagged, round(avg(z_score), 2) AS avg_z_score,
       round(max(z_score), 2) AS max_z_score, CAST(max(CAST(is_holiday_week AS INTEGER)) AS BIGINT) AS source_flagged_holiday
FROM sales_anomalies WHERE anomaly_type = 'Positive Anomaly (Spike)'
GROUP BY partition_date ORDER BY stores_flagged DESC, partition_date
