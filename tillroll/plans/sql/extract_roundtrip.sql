-- The anomaly tails as read back from their extract.
SELECT * FROM anomaly_tails WHERE store_id IS NOT NULL
