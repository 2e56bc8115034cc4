-- The current feed: delivered text of every line still in force.
SELECT w.source_file, w.line_no, w.batch_id, w.received_at, w.Store, w.Week_ending_date, w.Weekly_Sales,
       w.Is_holiday_week, w.Fuel_price, w.CPI, w.Unemployment
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM weekly_feed) w
JOIN stage_sales s ON s.source_file = w.source_file AND s.line_no = w.line_no
