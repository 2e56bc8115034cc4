-- Staged store numbers missing from the region seed.
SELECT store_id, CAST(count(*) AS BIGINT) AS rows FROM stage_sales
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_regions) GROUP BY 1
