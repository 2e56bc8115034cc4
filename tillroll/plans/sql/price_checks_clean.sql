-- Usable prices, each scrape counted once (least check id).
SELECT check_id, checked_at, region_id, category_id, competitor_id, product_ref, price, was_price, in_stock
FROM price_checks WHERE price > 0
QUALIFY row_number() OVER (PARTITION BY competitor_id, product_ref, region_id, date_trunc('minute', checked_at)
                           ORDER BY check_id) = 1
