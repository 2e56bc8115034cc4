-- Resilience figures of the least store id in its high-unemployment weeks.
SELECT CAST(count(*) AS BIGINT) AS high_u_weeks, round(avg(resilience_index_alltime) * 100, 1) AS idx_alltime,
       round(avg(resilience_index_trailing) * 100, 1) AS idx_trailing
FROM unemployment_resilience
WHERE is_high_unemployment_period AND store_id = (SELECT min(store_id) FROM unemployment_resilience)
