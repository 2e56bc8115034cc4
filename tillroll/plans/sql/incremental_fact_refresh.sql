-- Fact rows per month touched by batches after 300 (NULL month for unparsed dates).
WITH m AS (
    SELECT DISTINCT CAST(date_trunc('month', partition_date) AS DATE) AS month_start
    FROM parsed_lines WHERE batch_id > 300
)
SELECT m.month_start, CAST(count(f.is_invalid_sales) AS BIGINT) AS fact_rows
FROM m LEFT JOIN sales_fact f
  ON CAST(date_trunc('month', f.partition_date) AS DATE) IS NOT DISTINCT FROM m.month_start
GROUP BY 1
