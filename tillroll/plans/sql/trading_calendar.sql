-- One row per day of 2019-2026 with week numbers and trading flags.
WITH days AS (
    SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
), flags AS (
    SELECT partition_date, bool_or(is_holiday_week) AS any_holiday
    FROM stage_sales WHERE partition_date IS NOT NULL GROUP BY 1
)
SELECT
    date_id,
    CAST(year(date_id) AS BIGINT) AS year_num,
    CAST(month(date_id) AS BIGINT) AS month_num,
    CAST(strftime(date_id, '%U') AS BIGINT) AS week_num,
    CAST(weekofyear(date_id) AS BIGINT) AS iso_week_num,
    CAST(dayofweek(date_id) + 1 AS BIGINT) AS day_of_week_num,
    strftime(date_id, '%Y-%m') AS year_month,
    dayofweek(date_id) IN (0, 6) AS is_weekend,
    COALESCE(f.any_holiday, FALSE) AS is_holiday,
    (month(date_id) = 12 AND day(date_id) BETWEEN 15 AND 24) AS is_pre_christmas_week,
    COALESCE(f.any_holiday, FALSE) OR (month(date_id) = 12 AND day(date_id) BETWEEN 15 AND 24) AS is_trading_peak_week
FROM days LEFT JOIN flags f ON f.partition_date = days.date_id
