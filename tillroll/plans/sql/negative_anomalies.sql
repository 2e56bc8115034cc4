-- Drops below minus three under either frame, worst first.
SELECT store_id, partition_date, round(z_fix, 2) AS z_corrected, round(z_cur, 2) AS z_as_shipped,
       round(weekly_sales_amount, 0) AS sales, round(avg_fix, 0) AS baseline_52w
FROM dual_frames WHERE n_fix > 10 AND (z_fix < -3 OR z_cur < -3)
ORDER BY z_fix ASC NULLS LAST, store_id, partition_date
