-- Share of valid sales held by the ten largest stores.
SELECT CAST(count(*) AS BIGINT) AS top_k, sum(t.total_sales) AS top_sales, max(k.total_sales) AS total_sales,
       sum(t.total_sales) / NULLIF(max(k.total_sales), 0) AS share
FROM top_stores t, network_kpis k
