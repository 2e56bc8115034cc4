-- One staged row per current delivered line: typed, repaired, flagged.
WITH ranked AS (
    SELECT *,
        max({'b': batch_id, 'l': line_no}) OVER (PARTITION BY store_id, partition_date) AS latest
    FROM parsed_lines
)
SELECT
    source_file, line_no, batch_id, store_id, partition_date, is_date_recovered,
    raw_weekly_sales_amount,
    COALESCE(raw_weekly_sales_amount, 0.0) AS weekly_sales_amount_vnd,
    CASE WHEN raw_weekly_sales_amount IS NULL THEN 'MISSING'
         WHEN raw_weekly_sales_amount < 0 THEN 'NEGATIVE'
         WHEN raw_weekly_sales_amount = 0 THEN 'ZERO'
         ELSE 'VALID' END AS sales_quality_code,
    is_holiday_week, fuel_price_amount_vnd, cpi, unemployment_rate,
    NOT (raw_weekly_sales_amount IS NOT NULL AND raw_weekly_sales_amount > 0) AS is_invalid_sales
FROM ranked
WHERE store_id IS NULL OR partition_date IS NULL
   OR (latest.b = batch_id AND latest.l = line_no)
