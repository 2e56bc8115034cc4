-- Rows, stores and weeks above five and ten percent fuel growth.
SELECT CAST(count(*) AS BIGINT) AS store_weeks_total,
       CAST(count(*) FILTER (WHERE fuel_growth_pct > 0.05) AS BIGINT) AS spike_gt_5pct,
       CAST(count(DISTINCT store_id) FILTER (WHERE fuel_growth_pct > 0.05) AS BIGINT) AS stores_gt_5pct,
       CAST(count(DISTINCT partition_date) FILTER (WHERE fuel_growth_pct > 0.05) AS BIGINT) AS weeks_gt_5pct,
       CAST(count(*) FILTER (WHERE fuel_growth_pct > 0.10) AS BIGINT) AS spike_gt_10pct,
       CAST(count(DISTINCT store_id) FILTER (WHERE fuel_growth_pct > 0.10) AS BIGINT) AS stores_gt_10pct,
       CAST(count(DISTINCT partition_date) FILTER (WHERE fuel_growth_pct > 0.10) AS BIGINT) AS weeks_gt_10pct
FROM fuel_response
