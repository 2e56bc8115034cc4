-- Five largest absolute four-week gains.
SELECT store_id, comeback_start_date, round(absolute_comeback_growth, 0) AS abs_growth,
       round(pct_comeback_growth * 100, 1) AS pct_growth
FROM comeback_events ORDER BY absolute_comeback_growth DESC, store_id, comeback_start_date LIMIT 5
