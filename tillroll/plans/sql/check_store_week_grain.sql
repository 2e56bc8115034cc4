-- Store-week combinations held by more than one staged row.
SELECT store_id, partition_date, CAST(count(*) AS BIGINT) AS n FROM stage_sales GROUP BY ALL HAVING count(*) > 1
