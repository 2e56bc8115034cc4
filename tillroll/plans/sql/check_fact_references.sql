-- Fact version keys with no dimension row.
SELECT store_sk, CAST(count(*) AS BIGINT) AS rows FROM sales_fact
WHERE store_sk IS NOT NULL AND store_sk NOT IN (SELECT store_sk FROM store_versions) GROUP BY 1
