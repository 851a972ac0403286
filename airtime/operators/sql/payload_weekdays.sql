-- Weekday rows rebuilt from each loadable payload's daily series.
SELECT payload_id, client_id, CAST(dayofweek(d) AS INT) AS day_order, dayname(d) AS day_name,
  SUM(coalesce(spend, 0.0)) AS spend, SUM(coalesce(impressions, 0.0)) AS impressions,
  SUM(coalesce(responses, 0.0)) AS responses, SUM(coalesce(conversions, 0.0)) AS conversions,
  SUM(coalesce(revenue, 0.0)) AS revenue, CAST(SUM(trunc(coalesce(spot_count, 0.0))) AS BIGINT) AS spot_count
FROM (SELECT *, {{date:date_text}} AS d FROM ({{payload_elements}}) WHERE grain = 'daily')
WHERE d IS NOT NULL
GROUP BY payload_id, client_id, day_order, day_name
