-- Anomaly tails as points; no store highlighted.
SELECT store_id, partition_date, rolling_52w_avg AS baseline, z_score AS z, weekly_sales_amount_vnd AS sales,
       CASE WHEN z_score > 0 THEN 'up' ELSE 'down' END AS direction, FALSE AS highlighted
FROM anomaly_tails WHERE store_id IS NOT NULL
