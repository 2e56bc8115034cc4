-- Store-weeks above ten percent fuel growth, steepest first.
SELECT partition_date, store_id, round(fuel_growth_pct * 100, 1) AS fuel_growth, round(sales_growth_pct * 100, 1) AS sales_growth
FROM fuel_response WHERE fuel_growth_pct > 0.10 ORDER BY fuel_growth_pct DESC, store_id, partition_date
