-- Rolling z-score against up to 52 earlier valid rows of the store.
WITH s AS (
    SELECT store_id, partition_date, is_holiday_week, weekly_sales_amount_vnd,
        avg(weekly_sales_amount_vnd) OVER w AS rolling_52w_avg,
        stddev_samp(weekly_sales_amount_vnd) OVER w AS rolling_52w_stddev,
        CAST(count(weekly_sales_amount_vnd) OVER w AS BIGINT) AS baseline_weeks
    FROM scored_rows
    WINDOW w AS (PARTITION BY store_id ORDER BY partition_date ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)
), z AS (
    SELECT *, (weekly_sales_amount_vnd - rolling_52w_avg) / NULLIF(rolling_52w_stddev, 0) AS z_score
    FROM s WHERE baseline_weeks > 10
)
SELECT store_id, partition_date, is_holiday_week, weekly_sales_amount_vnd, rolling_52w_avg,
       rolling_52w_stddev, baseline_weeks, baseline_weeks = 52 AS has_full_52w_baseline, z_score,
       CASE WHEN z_score > 3 THEN 'Positive Anomaly (Spike)'
            WHEN z_score < -3 THEN 'Negative Anomaly (Drop)' ELSE 'Normal' END AS anomaly_type,
       CASE WHEN z_score IS NULL THEN NULL
            ELSE z_score < -3 OR (z_score > 3 AND NOT is_holiday_week) END AS requires_investigation
FROM z
