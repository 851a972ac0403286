-- Rollup rows of each tenant's latest loadable payload, cleaned like spot rollups.
SELECT client_id, grain, station, creative, daypart, day_order, day_name, air_date,
  spend, impressions, responses, conversions, revenue, spot_count, earliest_date, latest_date
FROM ({{load_report_payloads}})
WHERE payload_id IN (
    SELECT arg_max(payload_id, (fetched_at, payload_id)) FROM report_payloads
    WHERE {{json_object:body}} AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data.kpis') = 'OBJECT' GROUP BY client_id)
  AND CASE grain
    WHEN 'channel' THEN coalesce(station NOT IN ('', 'Unknown'), false)
    WHEN 'creative' THEN coalesce(creative NOT IN ('', 'Unknown'), false)
    WHEN 'daypart' THEN coalesce(daypart NOT IN ('', 'Unknown'), false)
    WHEN 'channel_daypart' THEN coalesce(station NOT IN ('', 'Unknown') AND daypart NOT IN ('', 'Unknown'), false)
    WHEN 'channel_creative' THEN coalesce(station NOT IN ('', 'Unknown') AND creative NOT IN ('', 'Unknown'), false)
    WHEN 'weekday' THEN day_order IS NOT NULL
    WHEN 'daily' THEN air_date IS NOT NULL
    ELSE true END
