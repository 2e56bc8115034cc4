-- The ten highest exclusive-frame spikes.
SELECT store_id, partition_date, round(z_fix, 2) AS z_corrected, round(z_cur, 2) AS z_as_shipped,
       round(weekly_sales_amount, 0) AS sales, round(avg_fix, 0) AS baseline_52w
FROM dual_frames WHERE n_fix > 10 AND z_fix IS NOT NULL
ORDER BY z_fix DESC, store_id, partition_date LIMIT 10
