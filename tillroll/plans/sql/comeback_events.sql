-- What followed each valid week whose sales did not rise.
WITH s AS (
    SELECT store_id, partition_date, weekly_sales_amount_vnd AS x,
        lag(weekly_sales_amount_vnd) OVER w AS prev_x,
        sum(weekly_sales_amount_vnd) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS past4,
        sum(weekly_sales_amount_vnd) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS next4,
        count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS next_n
    FROM scored_rows
    WINDOW w AS (PARTITION BY store_id ORDER BY partition_date)
)
SELECT store_id, partition_date AS comeback_start_date,
       past4 AS cumulative_sales_past_4_weeks, next4 AS cumulative_sales_next_4_weeks,
       next4 - past4 AS absolute_comeback_growth, (next4 - past4) / NULLIF(past4, 0) AS pct_comeback_growth
FROM s WHERE x <= prev_x AND next_n = 4
