-- Spend per region and Saturday-Friday week.
SELECT region_id, CAST(spend_date + CAST((5 - dayofweek(spend_date) + 7) % 7 AS INTEGER) AS DATE) AS week_ending,
       sum(spend) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns, CAST(count(DISTINCT channel) AS BIGINT) AS channels
FROM marketing_spend_clean GROUP BY 1, 2
