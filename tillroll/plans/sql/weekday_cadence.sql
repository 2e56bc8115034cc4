-- Rows per weekday name of the week-ending date.
SELECT dayname(partition_date) AS weekday, CAST(count(*) AS BIGINT) AS n FROM stage_sales GROUP BY 1
