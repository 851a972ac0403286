-- Per tenant, creative and week since it first aired: sums, spot count and floored ratios.
SELECT *, spend / greatest(impressions, 1.0) * 1000 AS cpm, spend / greatest(conversions, 1.0) AS cpc,
  spend / greatest(responses, 1.0) AS cpr, revenue / greatest(spend, 1.0) AS roas,
  conversions / greatest(responses, 1.0) AS resp_conv_rate
FROM (SELECT s.client_id, s.creative, CAST((s.air_date - f.first_air_date) // 7 + 1 AS INT) AS week_no, f.first_air_date,
  CAST(SUM(spend) AS DOUBLE) AS spend, CAST(SUM(impressions) AS DOUBLE) AS impressions,
  CAST(SUM(responses) AS DOUBLE) AS responses, CAST(SUM(conversions) AS DOUBLE) AS conversions,
  CAST(SUM(revenue) AS DOUBLE) AS revenue, COUNT(*) AS spot_count
  FROM spots s JOIN (SELECT client_id, creative, MIN(air_date) AS first_air_date FROM spots GROUP BY ALL) f
    ON s.client_id = f.client_id AND s.creative = f.creative
  WHERE s.air_date IS NOT NULL AND s.creative NOT IN ('', 'Unknown') GROUP BY ALL)
