-- Store-weeks of the newest delivery batch beside the figure staged before it.
WITH newest AS (SELECT max(batch_id) AS b FROM weekly_feed),
earlier AS (
    SELECT store_id, partition_date, raw_weekly_sales_amount AS amount, source_file FROM parsed_lines
    WHERE batch_id < (SELECT b FROM newest) AND store_id IS NOT NULL AND partition_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY store_id, partition_date ORDER BY batch_id DESC, line_no DESC) = 1
), before AS (
    SELECT * FROM earlier QUALIFY row_number() OVER (PARTITION BY store_id, partition_date ORDER BY source_file DESC) = 1
)
SELECT s.source_file, s.line_no, s.store_id, s.partition_date, s.raw_weekly_sales_amount AS sales, b.amount AS previous_sales,
       CASE WHEN b.source_file IS NULL THEN 'new' WHEN b.amount IS NOT DISTINCT FROM s.raw_weekly_sales_amount THEN 'repeated'
            ELSE 'restated' END AS change
FROM stage_sales s LEFT JOIN before b USING (store_id, partition_date)
WHERE s.batch_id = (SELECT b FROM newest) AND s.store_id IS NOT NULL AND s.partition_date IS NOT NULL
