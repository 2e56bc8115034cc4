"""What the rows and columns of the built tables mean, as analysts read it in the catalog."""

TABLES = {
    "store_regions": "One row per store: the region it belongs to.",
    "stage_sales": "One row per delivered line that is still in force, typed and flagged; bad lines are kept.",
    "store_versions": "One row per store and reported week: the store's attributes from then to its next week.",
    "trading_calendar": "One row per day from 2019 to 2026.",
    "sales_fact": "One row per staged line: its sales, quality flags and the store version in force that week.",
    "monthly_sales": "One row per month: valid sales of the whole network.",
    "monthly_growth": "One row per store and month, compared with the store's month before that has sales.",
    "sales_anomalies": "One row per valid store-week with over 10 earlier ones: how unusual its sales were for the store.",
    "comeback_events": "One row per week in which a store's sales did not rise: the four weeks after it against those before.",
    "fuel_response": "One row per valid store-week with a week before it: growth of sales against growth of the fuel price.",
    "unemployment_resilience": "One row per valid store-week: sales against the store's averages, and local unemployment.",
}

# Columns mean the same in every table, unless COLUMNS_OF says otherwise.
COLUMNS = {
    "store_id": "Store number.",
    "region_id": "Number of the store's region.",
    "region_name": "Name of the store's region.",
    "source_file": "Delivery file that holds the line.",
    "line_no": "Line number within the delivery file.",
    "batch_id": "Delivery batch; later batches have greater numbers.",
    "partition_date": "Last day of the sales week, normally a Friday; NULL if it could not be read.",
    "is_date_recovered": "True if the delivered date could not be read as it stood.",
    "raw_weekly_sales_amount": "Sales of the week as delivered, in VND; NULL if missing or not a number.",
    "weekly_sales_amount_vnd": "Sales of the week in VND; 0 if missing.",
    "sales_quality_code": "VALID, or why the sales do not count: MISSING, NEGATIVE or ZERO.",
    "is_holiday_week": "True if the feed marks the week as a holiday week.",
    "fuel_price_amount_vnd": "Local fuel price of the week in VND.",
    "cpi": "Local consumer price index of the week, in index points.",
    "unemployment_rate": "Local unemployment of the week in percent.",
    "is_invalid_sales": "True if the sales are missing, zero or negative and are left out of analyses.",
    "store_sk": "Key of the store version in force that week.",
    "sales_sk": "Key of the store and week; NULL if either is unknown.",
    "valid_from": "First day on which the version is in force.",
    "valid_to": "Day on which the next version takes over; 9999-12-31 for the current one.",
    "is_current": "True for the store's latest version.",
    "date_id": "Calendar day.",
    "year_num": "Calendar year.",
    "month_num": "Month of the year, 1 to 12.",
    "week_num": "Week of the year, starting on Sundays; 0 before the first Sunday.",
    "iso_week_num": "ISO 8601 week of the year.",
    "day_of_week_num": "Day of the week, from 1 for Sunday to 7 for Saturday.",
    "year_month": "Year and month, as in 2024-05.",
    "is_weekend": "True on Saturdays and Sundays.",
    "is_holiday": "True if any store reports a holiday week that ends on this day.",
    "is_pre_christmas_week": "True from 15 to 24 December.",
    "is_trading_peak_week": "True on holidays and before Christmas.",
    "loaded_at": "Time of the run that loaded the row.",
    "total_monthly_sales": "Valid sales of the month in VND.",
    "weeks_in_month": "Number of weeks with valid sales that end in the month.",
    "active_stores": "Number of stores with valid sales in the month.",
    "avg_weekly_sales_in_month": "Network sales of an average week of the month, in VND.",
    "is_partial_month": "True if the feed starts or ends within the month.",
    "prev_month_sales": "The store's sales in its month before, in VND.",
    "prev_weeks_in_month": "Number of weeks with valid sales in the store's month before.",
    "sales_growth_abs": "Change of sales from the month before, in VND.",
    "sales_growth_pct": "Change of sales from the month before, as a fraction of it.",
    "is_comparable": "True if both months are whole and have equally many weeks.",
    "avg_weekly_growth_pct": "Change of sales per week from the month before, as a fraction.",
    "rolling_52w_avg": "Mean sales of the store's up to 52 valid weeks before, in VND.",
    "rolling_52w_stddev": "Standard deviation of sales over the same weeks, in VND.",
    "baseline_weeks": "Number of earlier weeks that the mean rests on, at most 52.",
    "has_full_52w_baseline": "True if the mean rests on 52 weeks.",
    "z_score": "Distance of the week's sales from the mean, in standard deviations.",
    "anomaly_type": "Spike above 3 standard deviations, drop below -3, else normal.",
    "requires_investigation": "True for drops, and for spikes outside holiday weeks.",
    "comeback_start_date": "Last day of the week in which sales did not rise.",
    "cumulative_sales_past_4_weeks": "Sales of that week and up to three valid weeks before, in VND.",
    "cumulative_sales_next_4_weeks": "Sales of the next four valid weeks, in VND.",
    "absolute_comeback_growth": "Next four weeks less past four weeks, in VND.",
    "pct_comeback_growth": "The same difference as a fraction of the past four weeks.",
    "fuel_growth_pct": "Change of the fuel price from the valid week before, as a fraction.",
    "fuel_spike_bucket": "Size of the fuel price's rise: over 10%, 5-10% or up to 5%.",
    "economic_trend_type": "Whether sales rose (resilient) or not (vulnerable) while fuel rose by over 5%.",
    "bucket_rows": "Number of rows of the table in the same fuel bucket.",
    "baseline_sales_alltime": "Mean sales of all valid weeks of the store, in VND.",
    "baseline_sales_trailing_52w": "Mean sales of the store's up to 52 valid weeks before, in VND.",
    "is_high_unemployment_period": "True if unemployment is over one standard deviation above the store's mean.",
    "resilience_index_alltime": "Sales as a multiple of the mean of all weeks.",
    "resilience_index_trailing": "Sales as a multiple of the mean of the weeks before.",
}

COLUMNS_OF = {
    "store_versions": {"store_sk": "Key of the version."},
    "fuel_response": {"sales_growth_pct": "Change of sales from the valid week before, as a fraction."},
}


def column_description(table: str, column: str) -> str:
    return COLUMNS_OF.get(table, {}).get(column) or COLUMNS[column]
