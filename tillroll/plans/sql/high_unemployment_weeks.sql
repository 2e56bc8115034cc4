-- Store-weeks flagged as high unemployment.
SELECT store_id, partition_date, unemployment_rate, resilience_index_alltime, resilience_index_trailing,
       is_high_unemployment_period
FROM unemployment_resilience WHERE is_high_unemployment_period
