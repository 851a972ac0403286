-- Running totals of every breakdown key by day.
SELECT client_id, grain, station, creative, daypart, day_order, day AS air_date,
  sum(spend) OVER past AS spend, sum(impressions) OVER past AS impressions, sum(responses) OVER past AS responses,
  sum(conversions) OVER past AS conversions, sum(revenue) OVER past AS revenue, CAST(sum(n) OVER past AS BIGINT) AS spot_count
FROM (SELECT client_id, grain, station, creative, daypart, day_order, day, sum(spend) AS spend, sum(impressions) AS impressions,
        sum(responses) AS responses, sum(conversions) AS conversions, sum(revenue) AS revenue, count(*) AS n
      FROM ({{spots_by_view_row}}) WHERE day IS NOT NULL AND grain <> 'daily' GROUP BY ALL)
WINDOW past AS (PARTITION BY client_id, grain, station, creative, daypart, day_order ORDER BY day)
