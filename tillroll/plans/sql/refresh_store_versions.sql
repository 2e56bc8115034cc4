-- Store versions that the deliveries after batch 300 add or change.
WITH early AS (
    SELECT * FROM parsed_lines WHERE batch_id <= 300 AND store_id IS NOT NULL AND partition_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, partition_date ORDER BY batch_id DESC, line_no DESC, source_file DESC) = 1
), late AS (
    SELECT * FROM stage_sales WHERE store_id IS NOT NULL AND partition_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, partition_date ORDER BY source_file DESC) = 1
), before AS (
    SELECT *, COALESCE(lead(partition_date) OVER (PARTITION BY store_id ORDER BY partition_date), DATE '9999-12-31') AS valid_to FROM early
), after AS (
    SELECT *, COALESCE(lead(partition_date) OVER (PARTITION BY store_id ORDER BY partition_date), DATE '9999-12-31') AS valid_to FROM late
), joined AS (
    SELECT a.store_id, a.partition_date AS valid_from,
        CASE WHEN b.valid_to IS NULL THEN 'opened'
             WHEN b.fuel_price_amount_vnd IS DISTINCT FROM a.fuel_price_amount_vnd OR b.cpi IS DISTINCT FROM a.cpi
                  OR b.unemployment_rate IS DISTINCT FROM a.unemployment_rate THEN 'corrected'
             WHEN b.valid_to <> a.valid_to THEN 'shortened' END AS change,
        b.valid_to AS previous_valid_to, a.valid_to
    FROM after a LEFT JOIN before b USING (store_id, partition_date)
)
SELECT * FROM joined WHERE change IS NOT NULL
