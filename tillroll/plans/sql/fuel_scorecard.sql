-- Mean sales growth and rising share during fuel spikes.
SELECT round(avg(sales_growth_pct) * 100, 4) AS mean_sales_growth_pct, CAST(count(*) AS BIGINT) AS n_store_weeks,
       round(avg(CASE WHEN sales_growth_pct > 0 THEN 1.0 ELSE 0.0 END) * 100, 1) AS pct_resilient
FROM fuel_response WHERE fuel_growth_pct > 0.05
