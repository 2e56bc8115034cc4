-- Valid fact rows with a store and a date: the input of the rolling marts.
SELECT * FROM sales_fact
WHERE NOT is_invalid_sales AND store_id IS NOT NULL AND partition_date IS NOT NULL
