-- Unrounded headline growth and rising share over fuel-spike weeks.
SELECT avg(sales_growth_pct) * 100 AS mean_growth_pct, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN sales_growth_pct > 0 THEN 1.0 ELSE 0.0 END) * 100 AS resilient_share_pct
FROM fuel_spike_weeks WHERE store_id IS NOT NULL AND sales_growth_pct IS NOT NULL HAVING count(*) > 0
