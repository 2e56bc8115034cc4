-- Every delivered line once, typed and with its repaired date.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM weekly_feed
), typed AS (
    SELECT
        source_file, line_no, batch_id,
        CASE WHEN regexp_full_match(trim(Store), '[+-]?[0-9]+(\.0+)?')
             THEN TRY_CAST(regexp_replace(trim(Store), '\.0+$', '') AS BIGINT) END AS store_id,
        CASE WHEN regexp_full_match(trim(Week_ending_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN TRY_CAST(
                 regexp_extract(trim(Week_ending_date), '([0-9]{4})$', 1) || '-' ||
                 lpad(CAST(CAST(split_part(trim(Week_ending_date), '/', 2) AS INTEGER) AS VARCHAR), 2, '0') || '-' ||
                 lpad(CAST(CAST(split_part(trim(Week_ending_date), '/', 1) AS INTEGER) AS VARCHAR), 2, '0')
                 AS DATE) END AS parsed_date,
        Week_ending_date AS raw_date,
        CASE WHEN regexp_full_match(trim(Weekly_Sales), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(trim(Weekly_Sales) AS DOUBLE) END AS raw_weekly_sales_amount,
        CASE WHEN regexp_full_match(trim(Is_holiday_week), '[+-]?0*[1-9][0-9]*') THEN TRUE
             WHEN regexp_full_match(trim(Is_holiday_week), '[+-]?0+') THEN FALSE
             WHEN lower(trim(Is_holiday_week)) = 'true' THEN TRUE
             ELSE FALSE END AS is_holiday_week,
        CASE WHEN regexp_full_match(trim(Fuel_price), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(trim(Fuel_price) AS DOUBLE) END AS fuel_price_amount_vnd,
        CASE WHEN regexp_full_match(trim(CPI), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(trim(CPI) AS DOUBLE) END AS cpi,
        CASE WHEN regexp_full_match(trim(Unemployment), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(trim(Unemployment) AS DOUBLE) END AS unemployment_rate
    FROM lines
), dated AS (
    SELECT *,
        COALESCE(parsed_date, CASE WHEN raw_date = '14/13/2019' THEN DATE '2019-06-14' END) AS partition_date,
        parsed_date IS NULL AS is_date_recovered
    FROM typed
)
SELECT * FROM dated
