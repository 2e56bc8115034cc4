-- Per week, stores spiking under the exclusive frame.
SELECT partition_date, CAST(count(*) AS BIGINT) AS stores_flagged, round(avg(z_fix), 2) AS avg_z,
       round(max(z_fix), 2) AS max_z, bool_or(is_holiday_week) AS flagged_holiday_week
FROM dual_frames WHERE z_fix > 3 AND n_fix > 10
GROUP BY partition_date ORDER BY stores_flagged DESC, partition_date
