-- Repeated version keys and empty or reversed validity intervals.
SELECT 'unique_store_sk' AS check_name, store_sk, CAST(NULL AS DATE) AS valid_from, CAST(count(*) AS BIGINT) AS n
FROM store_versions WHERE store_sk IS NOT NULL GROUP BY store_sk HAVING count(*) > 1
UNION ALL
SELECT 'valid_from_before_valid_to', store_sk, valid_from, CAST(1 AS BIGINT)
FROM store_versions WHERE NOT (valid_from < valid_to)
