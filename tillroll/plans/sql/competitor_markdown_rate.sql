-- Per competitor and month: checks, promotion share, out-of-stock share.
SELECT competitor_id, CAST(date_trunc('month', CAST(timezone('UTC', checked_at) AS DATE)) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS checks, avg(CASE WHEN was_price > price THEN 1.0 ELSE 0.0 END) AS promo_share,
       avg(CASE WHEN in_stock IS NULL THEN NULL WHEN in_stock THEN 0.0 ELSE 1.0 END) AS out_of_stock_share
FROM price_checks_clean GROUP BY 1, 2
