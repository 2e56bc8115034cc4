-- Sales per unit of spend by region-week.
SELECT m.region_id, m.week_ending, m.spend, s.total_sales, s.total_sales / m.spend AS sales_per_spend,
       CAST(m.clicks AS DOUBLE) / NULLIF(m.impressions, 0) AS ctr
FROM regional_marketing_weekly m JOIN region_weekly_sales s ON s.region_id = m.region_id AND s.partition_date = m.week_ending
WHERE m.spend > 0
