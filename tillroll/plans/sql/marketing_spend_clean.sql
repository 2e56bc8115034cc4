-- Daily spend with normalised channels, latest pull per key.
SELECT campaign_id, region_id, spend_date, lower(trim(channel)) AS channel, spend, impressions, clicks, pulled_at
FROM marketing_spend WHERE region_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign_id, region_id, spend_date, lower(trim(channel))
                           ORDER BY pulled_at DESC, spend DESC NULLS LAST) = 1
