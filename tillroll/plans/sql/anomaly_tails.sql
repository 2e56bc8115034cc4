-- Both anomaly tails, highest z first.
SELECT store_id, partition_date, weekly_sales_amount_vnd, rolling_52w_avg, z_score, anomaly_type,
       requires_investigation, is_holiday_week, baseline_weeks, has_full_52w_baseline
FROM sales_anomalies WHERE abs(z_score) > 3
ORDER BY z_score DESC, store_id, partition_date
