-- Per store, growth over all spike weeks against rising weeks only.
WITH s AS (
    SELECT store_id, CAST(count(*) AS BIGINT) AS spike_weeks,
           CAST(count(*) FILTER (WHERE sales_growth_pct > 0) AS BIGINT) AS positive_weeks,
           avg(sales_growth_pct) * 100 AS m_all,
           avg(sales_growth_pct) FILTER (WHERE sales_growth_pct > 0) * 100 AS m_pos
    FROM fuel_response WHERE fuel_growth_pct > 0.05 GROUP BY store_id
)
SELECT store_id, spike_weeks, positive_weeks, round(m_all, 2) AS mean_growth_all_weeks,
       round(m_pos, 2) AS mean_growth_positive_only
FROM s WHERE spike_weeks >= 8 ORDER BY m_all DESC, store_id
