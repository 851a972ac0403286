-- Each tenant's ratios on a station beside those of the other tenants there together.
WITH own AS (SELECT client_id, station, SUM(spend) AS spend, SUM(impressions) AS impressions,
    SUM(responses) AS responses, SUM(conversions) AS conversions, SUM(revenue) AS revenue
  FROM spots WHERE station NOT IN ('', 'Unknown') GROUP BY client_id, station),
peer AS (SELECT o.client_id, o.station, COUNT(*) AS peers, CAST(SUM(p.spend) AS DOUBLE) AS spend,
    CAST(SUM(p.impressions) AS DOUBLE) AS impressions, CAST(SUM(p.responses) AS DOUBLE) AS responses,
    CAST(SUM(p.conversions) AS DOUBLE) AS conversions, CAST(SUM(p.revenue) AS DOUBLE) AS revenue
  FROM own o JOIN own p ON o.station = p.station AND o.client_id <> p.client_id GROUP BY o.client_id, o.station)
SELECT o.client_id, o.station, CAST(o.spend AS DOUBLE) AS spend,
  CAST(o.spend AS DOUBLE) / greatest(CAST(o.impressions AS DOUBLE), 1.0) * 1000 AS cpm,
  CAST(o.spend AS DOUBLE) / greatest(CAST(o.conversions AS DOUBLE), 1.0) AS cpc,
  CAST(o.spend AS DOUBLE) / greatest(CAST(o.responses AS DOUBLE), 1.0) AS cpr,
  CAST(o.revenue AS DOUBLE) / greatest(CAST(o.spend AS DOUBLE), 1.0) AS roas,
  CAST(o.conversions AS DOUBLE) / greatest(CAST(o.responses AS DOUBLE), 1.0) AS resp_conv_rate,
  coalesce(p.peers, 0) AS peers,
  CASE WHEN p.peers > 0 THEN p.spend / greatest(p.impressions, 1.0) * 1000 END AS peer_cpm,
  CASE WHEN p.peers > 0 THEN p.spend / greatest(p.conversions, 1.0) END AS peer_cpc,
  CASE WHEN p.peers > 0 THEN p.spend / greatest(p.responses, 1.0) END AS peer_cpr,
  CASE WHEN p.peers > 0 THEN p.revenue / greatest(p.spend, 1.0) END AS peer_roas,
  CASE WHEN p.peers > 0 THEN p.conversions / greatest(p.responses, 1.0) END AS peer_resp_conv_rate
FROM own o LEFT JOIN peer p ON o.client_id = p.client_id AND o.station = p.station
