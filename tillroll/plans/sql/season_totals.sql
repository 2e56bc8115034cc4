-- Per year, weeks and total in millions inside 1 February - 22 October.
SELECT CAST(year(partition_date) AS BIGINT) AS yr, CAST(count(DISTINCT partition_date) AS BIGINT) AS weeks,
       round(sum(weekly_sales_amount_vnd) / 1e6, 1) AS total_mn
FROM stage_sales
WHERE NOT is_invalid_sales AND partition_date BETWEEN make_date(year(partition_date), 2, 1) AND make_date(year(partition_date), 10, 22)
GROUP BY 1
