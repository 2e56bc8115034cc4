-- Latest weather pull per store-week, failed readings nulled.
SELECT store_id, week_ending, CASE WHEN mean_temp_c = -999.0 THEN NULL ELSE mean_temp_c END AS mean_temp_c,
       rain_mm, severe_days, fetched_at
FROM weather_weekly
QUALIFY row_number() OVER (PARTITION BY store_id, week_ending
                           ORDER BY fetched_at DESC, rain_mm DESC NULLS LAST, mean_temp_c DESC NULLS LAST) = 1
