-- Every staged row keyed to the version in force that week (no load time).
SELECT
    CASE WHEN s.store_id IS NOT NULL AND s.partition_date IS NOT NULL
         THEN hash(s.store_id, s.partition_date) END AS sales_sk,
    v.store_sk, s.store_id, s.partition_date, s.is_holiday_week, s.weekly_sales_amount_vnd,
    s.is_invalid_sales, s.sales_quality_code, s.is_date_recovered,
    v.region_id, v.fuel_price_amount_vnd, v.unemployment_rate
FROM stage_sales s
LEFT JOIN store_versions v
  ON v.store_id = s.store_id AND v.valid_from <= s.partition_date AND s.partition_date < v.valid_to
