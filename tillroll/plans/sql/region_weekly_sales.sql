-- Valid keyed sales per region and week.
SELECT region_id, partition_date, sum(weekly_sales_amount_vnd) AS total_sales,
       CAST(count(DISTINCT store_id) AS BIGINT) AS stores
FROM scored_rows WHERE store_sk IS NOT NULL GROUP BY 1, 2
