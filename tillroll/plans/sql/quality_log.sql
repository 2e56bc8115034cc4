-- Fact rows excluded as invalid or with a recovered date.
SELECT store_id, partition_date, sales_quality_code, is_date_recovered, weekly_sales_amount_vnd
FROM sales_fact WHERE is_invalid_sales OR is_date_recovered
ORDER BY partition_date ASC NULLS FIRST, store_id ASC NULLS FIRST, sales_quality_code
