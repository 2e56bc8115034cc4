-- Each store's version in force on 2023-06-30.
SELECT store_id, region_id, region_name, fuel_price_amount_vnd, cpi, unemployment_rate, valid_from, valid_to
FROM store_versions WHERE valid_from <= DATE '2023-06-30' AND DATE '2023-06-30' < valid_to
