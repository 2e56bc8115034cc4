-- Stores holding up best in high-unemployment weeks.
WITH s AS (
    SELECT store_id, CAST(count(*) AS BIGINT) AS high_u_weeks, avg(resilience_index_alltime) AS m_all,
           avg(resilience_index_trailing) AS m_trail
    FROM unemployment_resilience WHERE is_high_unemployment_period GROUP BY store_id
)
SELECT store_id, high_u_weeks, round(m_all * 100, 1) AS resilience_alltime_baseline,
       round(m_trail * 100, 1) AS resilience_trailing_52w
FROM s WHERE high_u_weeks >= 10 ORDER BY m_all DESC NULLS LAST, store_id LIMIT 6
