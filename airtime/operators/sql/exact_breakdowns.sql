-- The six breakdown grains with exact decimal sums.
SELECT * FROM (
  SELECT client_id, 'channel' AS grain, station AS station, NULL::VARCHAR AS creative, NULL::VARCHAR AS daypart, NULL::INT AS day_order, SUM(spend) AS spend, SUM(impressions) AS impressions,
    SUM(responses) AS responses, SUM(conversions) AS conversions, SUM(revenue) AS revenue, COUNT(*) AS spot_count
  FROM spots WHERE coalesce(station NOT IN ('', 'Unknown'), false) GROUP BY client_id, station
  UNION ALL
  SELECT client_id, 'creative' AS grain, NULL::VARCHAR, creative, NULL::VARCHAR, NULL::INT, SUM(spend) AS spend, SUM(impressions) AS impressions,
    SUM(responses) AS responses, SUM(conversions) AS conversions, SUM(revenue) AS revenue, COUNT(*) AS spot_count
  FROM spots WHERE coalesce(creative NOT IN ('', 'Unknown'), false) GROUP BY client_id, creative
  UNION ALL
  SELECT client_id, 'daypart' AS grain, NULL::VARCHAR, NULL::VARCHAR, daypart, NULL::INT, SUM(spend) AS spend, SUM(impressions) AS impressions,
    SUM(responses) AS responses, SUM(conversions) AS conversions, SUM(revenue) AS revenue, COUNT(*) AS spot_count
  FROM spots WHERE coalesce(daypart NOT IN ('', 'Unknown'), false) GROUP BY client_id, daypart
  UNION ALL
  SELECT client_id, 'weekday' AS grain, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, CAST(dayofweek(air_date) AS INT), SUM(spend) AS spend, SUM(impressions) AS impressions,
    SUM(responses) AS responses, SUM(conversions) AS conversions, SUM(revenue) AS revenue, COUNT(*) AS spot_count
  FROM spots WHERE air_date IS NOT NULL GROUP BY client_id, dayofweek(air_date)
  UNION ALL
  SELECT client_id, 'channel_daypart' AS grain, station, NULL::VARCHAR, daypart, NULL::INT, SUM(spend) AS spend, SUM(impressions) AS impressions,
    SUM(responses) AS responses, SUM(conversions) AS conversions, SUM(revenue) AS revenue, COUNT(*) AS spot_count
  FROM spots WHERE coalesce(station NOT IN ('', 'Unknown'), false) AND coalesce(daypart NOT IN ('', 'Unknown'), false) GROUP BY client_id, station, daypart
  UNION ALL
  SELECT client_id, 'channel_creative' AS grain, station, creative, NULL::VARCHAR, NULL::INT, SUM(spend) AS spend, SUM(impressions) AS impressions,
    SUM(responses) AS responses, SUM(conversions) AS conversions, SUM(revenue) AS revenue, COUNT(*) AS spot_count
  FROM spots WHERE coalesce(station NOT IN ('', 'Unknown'), false) AND coalesce(creative NOT IN ('', 'Unknown'), false) GROUP BY client_id, station, creative)
