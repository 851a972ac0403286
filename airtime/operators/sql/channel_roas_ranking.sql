-- Stations ranked by return on ad spend per tenant.
SELECT client_id, station,
  CAST(row_number() OVER (PARTITION BY client_id ORDER BY roas DESC, station) AS INT) AS position,
  spend, impressions, responses, conversions, revenue, spot_count, cpm, cpc, cpr, roas, resp_conv_rate
FROM ({{channel_report}})
