-- Mean size rank of the stores leading each comeback ranking.
WITH totals AS (
    SELECT store_id, sum(weekly_sales_amount_vnd) AS total_sales FROM stage_sales
    WHERE NOT is_invalid_sales AND store_id IS NOT NULL GROUP BY 1
), ranks AS (SELECT store_id, rank() OVER (ORDER BY total_sales DESC) AS size_rank FROM totals),
leaders AS (
    (SELECT 'absolute' AS ranking, store_id FROM comeback_events
     ORDER BY absolute_comeback_growth DESC, store_id, comeback_start_date LIMIT 10)
    UNION ALL
    (SELECT 'relative', store_id FROM comeback_events
     ORDER BY pct_comeback_growth DESC NULLS LAST, store_id, comeback_start_date LIMIT 10)
)
SELECT ranking, round(avg(size_rank), 1) AS avg_store_size_rank
FROM (SELECT DISTINCT ranking, store_id FROM leaders) l JOIN ranks USING (store_id)
GROUP BY ranking ORDER BY ranking
