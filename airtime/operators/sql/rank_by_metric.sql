-- Shown rows ranked by spend, descending, per tenant and grain.
SELECT client_id, grain, station, creative, daypart, day_order, coalesce(spend, 0.0) AS metric_value,
  CAST(row_number() OVER (PARTITION BY client_id, grain ORDER BY coalesce(spend, 0.0) DESC,
    station NULLS FIRST, creative NULLS FIRST, daypart NULLS FIRST, day_order NULLS FIRST) AS INT) AS position
FROM ({{shown_rows}})
