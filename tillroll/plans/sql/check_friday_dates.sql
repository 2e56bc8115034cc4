-- Staged rows whose week-ending date is not a Friday.
SELECT source_file, line_no, store_id, partition_date, dayname(partition_date) AS weekday
FROM stage_sales WHERE dayofweek(partition_date) <> 5
