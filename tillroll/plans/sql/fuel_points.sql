-- Fuel-spike weeks as points in percent.
SELECT store_id, partition_date, fuel_growth_pct * 100 AS fuel_growth, sales_growth_pct * 100 AS sales_growth,
       economic_trend_type, fuel_spike_bucket
FROM fuel_spike_weeks WHERE store_id IS NOT NULL
