-- Competitor prices per region, category and sales week.
WITH c AS (SELECT *, CAST(timezone('UTC', checked_at) AS DATE) AS d FROM price_checks_clean)
SELECT region_id, category_id, CAST(d + CAST((5 - dayofweek(d) + 7) % 7 AS INTEGER) AS DATE) AS week_ending,
       CAST(count(*) AS BIGINT) AS checks, CAST(count(DISTINCT competitor_id) AS BIGINT) AS competitors,
       avg(price) AS mean_price, min(price) AS min_price,
       avg(CASE WHEN was_price > price THEN 1.0 ELSE 0.0 END) AS promo_share
FROM c GROUP BY 1, 2, 3
