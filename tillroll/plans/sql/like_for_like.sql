-- Per year, valid sales inside 1 February - 22 October.
SELECT CAST(year(partition_date) AS BIGINT) AS year_num, CAST(count(DISTINCT partition_date) AS BIGINT) AS weeks_in_window,
       sum(weekly_sales_amount_vnd) AS total_sales, avg(weekly_sales_amount_vnd) AS avg_sales_per_store_week
FROM sales_fact
WHERE NOT is_invalid_sales AND month(partition_date) * 100 + day(partition_date) BETWEEN 201 AND 1022
GROUP BY 1
