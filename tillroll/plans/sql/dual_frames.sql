-- Valid store-weeks scored under the inclusive and the exclusive frame.
WITH v AS (
    SELECT * FROM stage_sales WHERE NOT is_invalid_sales AND store_id IS NOT NULL AND partition_date IS NOT NULL
), s AS (
    SELECT store_id, partition_date, weekly_sales_amount_vnd AS weekly_sales_amount, is_holiday_week,
        avg(weekly_sales_amount_vnd) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS avg_cur,
        stddev_samp(weekly_sales_amount_vnd) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS sd_cur,
        CAST(count(*) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_cur,
        avg(weekly_sales_amount_vnd) OVER (w ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS avg_fix,
        stddev_samp(weekly_sales_amount_vnd) OVER (w ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS sd_fix,
        CAST(count(weekly_sales_amount_vnd) OVER (w ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS BIGINT) AS n_fix
    FROM v WINDOW w AS (PARTITION BY store_id ORDER BY partition_date)
)
SELECT *, (weekly_sales_amount - avg_cur) / NULLIF(sd_cur, 0) AS z_cur,
       (weekly_sales_amount - avg_fix) / NULLIF(sd_fix, 0) AS z_fix
FROM s WHERE n_cur > 10
