-- Five largest relative four-week gains.
SELECT store_id, comeback_start_date, round(pct_comeback_growth * 100, 1) AS pct_growth,
       round(absolute_comeback_growth, 0) AS abs_growth
FROM comeback_events ORDER BY pct_comeback_growth DESC NULLS LAST, store_id, comeback_start_date LIMIT 5
