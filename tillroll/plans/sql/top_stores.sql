-- The ten largest stores by valid sales, with region.
WITH t AS (
    SELECT f.store_id, max(v.region_name) AS region_name, sum(f.weekly_sales_amount_vnd) AS total_sales
    FROM sales_fact f JOIN store_versions v ON v.store_sk = f.store_sk
    WHERE NOT f.is_invalid_sales GROUP BY f.store_id
)
SELECT store_id, region_name, total_sales FROM t ORDER BY total_sales DESC, store_id LIMIT 10
