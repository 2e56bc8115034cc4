-- Week-over-week sales growth against fuel-price growth, classed and bucketed.
WITH s AS (
    SELECT store_id, partition_date, weekly_sales_amount_vnd, fuel_price_amount_vnd,
        lag(weekly_sales_amount_vnd) OVER w AS prev_sales,
        lag(fuel_price_amount_vnd) OVER w AS prev_fuel
    FROM scored_rows WINDOW w AS (PARTITION BY store_id ORDER BY partition_date)
), g AS (
    SELECT store_id, partition_date, weekly_sales_amount_vnd, fuel_price_amount_vnd,
        (weekly_sales_amount_vnd - prev_sales) / prev_sales AS sales_growth_pct,
        (fuel_price_amount_vnd - prev_fuel) / prev_fuel AS fuel_growth_pct
    FROM s WHERE prev_sales > 0 AND prev_fuel > 0
), c AS (
    SELECT *,
        CASE WHEN fuel_growth_pct > 0.10 THEN '>10%' WHEN fuel_growth_pct > 0.05 THEN '5-10%' ELSE '<=5%' END AS fuel_spike_bucket,
        CASE WHEN fuel_growth_pct > 0.05 AND sales_growth_pct > 0 THEN 'Counter-Cyclical (Resilient)'
             WHEN fuel_growth_pct > 0.05 THEN 'Pro-Cyclical (Vulnerable)' ELSE 'Normal / Neutral' END AS economic_trend_type
    FROM g
)
SELECT *, CAST(count(*) OVER (PARTITION BY fuel_spike_bucket) AS BIGINT) AS bucket_rows FROM c
