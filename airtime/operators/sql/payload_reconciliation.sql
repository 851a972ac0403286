-- Figures last served to each tenant beside those rebuilt from the spots of that time.
WITH served AS (
  SELECT client_id, grain, station, creative, daypart, day_order, air_date, sum(spend) AS spend, sum(impressions) AS impressions,
    sum(responses) AS responses, sum(conversions) AS conversions, sum(revenue) AS revenue, sum(spot_count) AS spot_count
  FROM ({{payload_rollups}}) GROUP BY ALL),
rebuilt AS (SELECT * FROM ({{all_rollups}}))
SELECT coalesce(s.client_id, r.client_id) AS client_id, p.payload_id, coalesce(s.grain, r.grain) AS grain,
  coalesce(s.station, r.station) AS station, coalesce(s.creative, r.creative) AS creative,
  coalesce(s.daypart, r.daypart) AS daypart, coalesce(s.day_order, r.day_order) AS day_order,
  coalesce(s.air_date, r.air_date) AS air_date,
  s.spend AS served_spend, r.spend AS rebuilt_spend, s.impressions AS served_impressions, r.impressions AS rebuilt_impressions,
  s.responses AS served_responses, r.responses AS rebuilt_responses, s.conversions AS served_conversions,
  r.conversions AS rebuilt_conversions, s.revenue AS served_revenue, r.revenue AS rebuilt_revenue,
  CAST(CASE WHEN s.grain <> 'total' THEN s.spot_count END AS BIGINT) AS served_spot_count, r.spot_count AS rebuilt_spot_count
FROM served s FULL JOIN rebuilt r ON s.client_id = r.client_id AND s.grain = r.grain
  AND s.station IS NOT DISTINCT FROM r.station AND s.creative IS NOT DISTINCT FROM r.creative
  AND s.daypart IS NOT DISTINCT FROM r.daypart AND s.day_order IS NOT DISTINCT FROM r.day_order
  AND s.air_date IS NOT DISTINCT FROM r.air_date
JOIN ({{latest_payloads}}) p ON p.client_id = coalesce(s.client_id, r.client_id)
