-- One-row profile of the staged feed.
SELECT CAST(count(*) AS BIGINT) AS rows_total, CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
       CAST(count(DISTINCT partition_date) AS BIGINT) AS weeks, min(partition_date) AS first_week,
       max(partition_date) AS last_week,
       CAST(count(*) FILTER (WHERE raw_weekly_sales_amount IS NULL) AS BIGINT) AS null_sales,
       CAST(count(*) FILTER (WHERE raw_weekly_sales_amount < 0) AS BIGINT) AS negative_sales,
       CAST(count(*) FILTER (WHERE fuel_price_amount_vnd IS NULL) AS BIGINT) AS null_fuel,
       CAST(count(*) FILTER (WHERE is_invalid_sales) AS BIGINT) AS invalid_flagged
FROM stage_sales
