-- Per tenant and station and creative: sums, spot count and floored ratios.
SELECT *, spend / greatest(impressions, 1.0) * 1000 AS cpm, spend / greatest(conversions, 1.0) AS cpc,
  spend / greatest(responses, 1.0) AS cpr, revenue / greatest(spend, 1.0) AS roas,
  conversions / greatest(responses, 1.0) AS resp_conv_rate
FROM (SELECT client_id, station, creative,
  CAST(SUM(spend) AS DOUBLE) AS spend, CAST(SUM(impressions) AS DOUBLE) AS impressions,
  CAST(SUM(responses) AS DOUBLE) AS responses, CAST(SUM(conversions) AS DOUBLE) AS conversions,
  CAST(SUM(revenue) AS DOUBLE) AS revenue, COUNT(*) AS spot_count
  FROM spots WHERE (station IS NOT NULL AND station NOT IN ('', 'Unknown')) AND (creative IS NOT NULL AND creative NOT IN ('', 'Unknown')) GROUP BY client_id, station, creative)
