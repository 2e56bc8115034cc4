-- Growth of mean sales per store-week from the first to the last year.
SELECT CAST(min(year_num) AS BIGINT) AS first_year, CAST(max(year_num) AS BIGINT) AS last_year,
       (arg_max(avg_sales_per_store_week, year_num) / arg_min(avg_sales_per_store_week, year_num) - 1) * 100 AS growth_pct
FROM like_for_like HAVING count(*) >= 2
