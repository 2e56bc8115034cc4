-- Weeks that moved at least four stores.
SELECT partition_date, stores_flagged, avg_z_score, max_z_score, source_flagged_holiday = 1 AS flagged
FROM spike_weeks WHERE stores_flagged >= 4 ORDER BY stores_flagged DESC, partition_date
