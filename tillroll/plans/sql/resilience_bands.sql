-- Trailing resilience index in percent, banded.
SELECT store_id, partition_date, unemployment_rate, resilience_index_trailing * 100 AS index_pct,
       CASE WHEN resilience_index_trailing * 100 >= 100 THEN '>=100'
            WHEN resilience_index_trailing * 100 < 80 THEN '<80' ELSE '80-100' END AS band
FROM high_unemployment_weeks
WHERE store_id IS NOT NULL AND resilience_index_trailing IS NOT NULL AND resilience_index_trailing <> 0
