-- The eight grains per tenant as one long table.
SELECT client_id, 'total' AS grain, NULL::VARCHAR AS station, NULL::VARCHAR AS creative,
  NULL::VARCHAR AS daypart, NULL::INT AS day_order, NULL::VARCHAR AS day_name, NULL::DATE AS air_date,
  total_spend AS spend, total_impressions AS impressions, total_responses AS responses,
  total_conversions AS conversions, total_revenue AS revenue, NULL::BIGINT AS spot_count,
  earliest_date, latest_date
FROM ({{kpi_totals}}) JOIN ({{date_bounds}}) USING (client_id)
UNION ALL SELECT client_id, 'channel', station, NULL, NULL, NULL, NULL, NULL,
  spend, impressions, responses, conversions, revenue, spot_count, NULL, NULL FROM ({{channel_report}})
UNION ALL SELECT client_id, 'creative', NULL, creative, NULL, NULL, NULL, NULL,
  spend, impressions, responses, conversions, revenue, spot_count, NULL, NULL FROM ({{creative_report}})
UNION ALL SELECT client_id, 'daypart', NULL, NULL, daypart, NULL, NULL, NULL,
  spend, impressions, responses, conversions, revenue, spot_count, NULL, NULL FROM ({{daypart_report}})
UNION ALL SELECT client_id, 'weekday', NULL, NULL, NULL, day_order, day_name, NULL,
  spend, impressions, responses, conversions, revenue, spot_count, NULL, NULL FROM ({{weekday_report}})
UNION ALL SELECT client_id, 'channel_daypart', station, NULL, daypart, NULL, NULL, NULL,
  spend, impressions, responses, conversions, revenue, spot_count, NULL, NULL FROM ({{channel_daypart_report}})
UNION ALL SELECT client_id, 'channel_creative', station, creative, NULL, NULL, NULL, NULL,
  spend, impressions, responses, conversions, revenue, spot_count, NULL, NULL FROM ({{channel_creative_report}})
UNION ALL SELECT client_id, 'daily', NULL, NULL, NULL, NULL, NULL, air_date,
  spend, impressions, responses, conversions, revenue, spot_count, NULL, NULL FROM ({{daily_totals}})
