-- Sums by month and breakdown key beside those of two earlier months.
WITH months AS (
  SELECT client_id, CAST(date_trunc('month', day) AS DATE) AS month, grain, station, creative, daypart, day_order,
    CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(impressions) AS DOUBLE) AS impressions,
    CAST(sum(responses) AS DOUBLE) AS responses, CAST(sum(conversions) AS DOUBLE) AS conversions,
    CAST(sum(revenue) AS DOUBLE) AS revenue, count(*) AS spot_count,
    concat_ws('|', client_id, grain, 's' || station, 'c' || creative, 'd' || daypart, day_order) AS row_key
  FROM ({{spots_by_view_row}}) WHERE day IS NOT NULL AND grain <> 'daily' GROUP BY ALL)
SELECT m.* EXCLUDE (row_key), p.spend AS previous_spend, p.impressions AS previous_impressions, p.responses AS previous_responses,
  p.conversions AS previous_conversions, p.revenue AS previous_revenue, p.spot_count AS previous_spot_count,
  y.spend AS year_ago_spend, y.impressions AS year_ago_impressions, y.responses AS year_ago_responses,
  y.conversions AS year_ago_conversions, y.revenue AS year_ago_revenue, y.spot_count AS year_ago_spot_count
FROM months m
LEFT JOIN months p ON p.row_key = m.row_key AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.row_key = m.row_key AND y.month = m.month - INTERVAL 12 MONTH
