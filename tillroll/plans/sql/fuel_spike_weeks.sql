-- Every row whose fuel price rose more than five percent.
SELECT store_id, partition_date, sales_growth_pct, fuel_growth_pct, economic_trend_type, fuel_spike_bucket
FROM fuel_response WHERE fuel_growth_pct > 0.05
