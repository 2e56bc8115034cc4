-- One issue label per logged quality row.
SELECT store_id, partition_date, CASE WHEN is_date_recovered THEN 'DATE RECOVERED' ELSE sales_quality_code END AS issue,
       weekly_sales_amount_vnd
FROM quality_log
