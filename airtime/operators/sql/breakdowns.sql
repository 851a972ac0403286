-- The six breakdown grains with their ratios, one long table.
SELECT client_id, grain, station, creative, daypart, day_order,
  spend, impressions, responses, conversions, revenue, spot_count,
  spend / greatest(impressions, 1.0) * 1000 AS cpm, spend / greatest(conversions, 1.0) AS cpc,
  spend / greatest(responses, 1.0) AS cpr, revenue / greatest(spend, 1.0) AS roas,
  conversions / greatest(responses, 1.0) AS resp_conv_rate
FROM ({{all_rollups}}) WHERE grain NOT IN ('total', 'daily')
