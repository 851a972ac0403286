SELECT client_id,
  CAST(SUM(spend) AS DOUBLE) AS total_spend, CAST(SUM(impressions) AS DOUBLE) AS total_impressions,
  CAST(SUM(responses) AS DOUBLE) AS total_responses, CAST(SUM(conversions) AS DOUBLE) AS total_conversions,
  CAST(SUM(revenue) AS DOUBLE) AS total_revenue
FROM spots GROUP BY client_id
