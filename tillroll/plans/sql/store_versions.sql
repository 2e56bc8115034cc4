-- Type-2 store dimension; the surrogate key is (store_id, valid_from) here.
SELECT
    hash(s.store_id, s.partition_date) AS store_sk,
    s.store_id, r.region_id, r.region_name,
    s.fuel_price_amount_vnd, s.cpi, s.unemployment_rate,
    s.partition_date AS valid_from,
    COALESCE(lead(s.partition_date) OVER (PARTITION BY s.store_id ORDER BY s.partition_date), DATE '9999-12-31') AS valid_to,
    lead(s.partition_date) OVER (PARTITION BY s.store_id ORDER BY s.partition_date) IS NULL AS is_current
FROM (SELECT * FROM stage_sales QUALIFY row_number() OVER (PARTITION BY store_id, partition_date ORDER BY source_file DESC) = 1) s
LEFT JOIN store_regions r ON r.store_id = s.store_id
WHERE s.store_id IS NOT NULL AND s.partition_date IS NOT NULL
