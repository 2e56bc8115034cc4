-- Regional weekly sales beside competitor price pressure.
WITH p AS (
    SELECT region_id, week_ending, CAST(sum(checks) AS BIGINT) AS checks, avg(mean_price) AS mean_category_price,
           sum(promo_share * checks) / sum(checks) AS promo_share
    FROM competitor_price_index GROUP BY 1, 2
)
SELECT s.region_id, p.week_ending, s.total_sales, s.stores, p.checks, p.mean_category_price, p.promo_share
FROM region_weekly_sales s JOIN p ON p.region_id = s.region_id AND p.week_ending = s.partition_date
