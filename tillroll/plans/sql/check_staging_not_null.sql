-- Not-null violations per checked staging column.
SELECT column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS violations FROM stage_sales
    UNION ALL SELECT 'partition_date', count(*) FILTER (WHERE partition_date IS NULL) FROM stage_sales
    UNION ALL SELECT 'is_date_recovered', count(*) FILTER (WHERE is_date_recovered IS NULL) FROM stage_sales
    UNION ALL SELECT 'weekly_sales_amount_vnd', count(*) FILTER (WHERE weekly_sales_amount_vnd IS NULL) FROM stage_sales
    UNION ALL SELECT 'sales_quality_code', count(*) FILTER (WHERE sales_quality_code IS NULL) FROM stage_sales
    UNION ALL SELECT 'is_invalid_sales', count(*) FILTER (WHERE is_invalid_sales IS NULL) FROM stage_sales
    UNION ALL SELECT 'is_holiday_week', count(*) FILTER (WHERE is_holiday_week IS NULL) FROM stage_sales
    UNION ALL SELECT 'cpi', count(*) FILTER (WHERE cpi IS NULL) FROM stage_sales
    UNION ALL SELECT 'unemployment_rate', count(*) FILTER (WHERE unemployment_rate IS NULL) FROM stage_sales
)
