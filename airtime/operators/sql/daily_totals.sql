-- Per tenant and air date: sums and spot count.
SELECT client_id, air_date, CAST(SUM(spend) AS DOUBLE) AS spend, CAST(SUM(impressions) AS DOUBLE) AS impressions,
  CAST(SUM(responses) AS DOUBLE) AS responses, CAST(SUM(conversions) AS DOUBLE) AS conversions,
  CAST(SUM(revenue) AS DOUBLE) AS revenue, COUNT(*) AS spot_count
FROM spots WHERE air_date IS NOT NULL GROUP BY client_id, air_date
