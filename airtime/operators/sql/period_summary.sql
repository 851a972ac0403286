SELECT client_id, CAST(SUM(spend) AS DOUBLE) AS total_spend, CAST(SUM(impressions) AS DOUBLE) AS total_impressions,
  CAST(SUM(responses) AS DOUBLE) AS total_responses, CAST(SUM(conversions) AS DOUBLE) AS total_conversions,
  CAST(SUM(revenue) AS DOUBLE) AS total_revenue, MIN(air_date) AS earliest_date, MAX(air_date) AS latest_date,
  CAST(SUM(revenue) AS DOUBLE) / greatest(CAST(SUM(spend) AS DOUBLE), 1.0) AS roas,
  CAST(SUM(spend) AS DOUBLE) / greatest(CAST(SUM(conversions) AS DOUBLE), 1.0) AS avg_cpp,
  CAST(SUM(spend) AS DOUBLE) / greatest(CAST(SUM(responses) AS DOUBLE), 1.0) AS cpr
FROM spots GROUP BY client_id
