-- Sales against all-period and trailing baselines, flagging high unemployment.
WITH s AS (
    SELECT store_id, partition_date, weekly_sales_amount_vnd, unemployment_rate,
        avg(unemployment_rate) OVER e AS u_mean, stddev_samp(unemployment_rate) OVER e AS u_sd,
        avg(weekly_sales_amount_vnd) OVER e AS baseline_sales_alltime,
        avg(weekly_sales_amount_vnd) OVER (PARTITION BY store_id ORDER BY partition_date
                                           ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS baseline_sales_trailing_52w
    FROM scored_rows WINDOW e AS (PARTITION BY store_id)
)
SELECT store_id, partition_date, weekly_sales_amount_vnd, unemployment_rate, baseline_sales_alltime,
       baseline_sales_trailing_52w,
       COALESCE(unemployment_rate > u_mean + u_sd, FALSE) AS is_high_unemployment_period,
       weekly_sales_amount_vnd / NULLIF(baseline_sales_alltime, 0) AS resilience_index_alltime,
       weekly_sales_amount_vnd / NULLIF(baseline_sales_trailing_52w, 0) AS resilience_index_trailing
FROM s
