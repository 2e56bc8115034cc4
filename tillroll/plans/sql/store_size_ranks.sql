-- Every store ranked by total valid sales, gaps after ties.
WITH t AS (
    SELECT store_id, sum(weekly_sales_amount_vnd) AS total_sales FROM stage_sales
    WHERE NOT is_invalid_sales AND store_id IS NOT NULL GROUP BY 1
)
SELECT store_id, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS BIGINT) AS size_rank FROM t
