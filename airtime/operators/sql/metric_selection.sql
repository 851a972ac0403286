-- Metrics of each visible heat-map module in catalog order.
SELECT client_id, module_id, position, grain, heat_enabled, metric,
  CAST(row_number() OVER (PARTITION BY client_id, module_id ORDER BY k) AS INT) AS metric_position
FROM (
  SELECT client_id, module_id, position, grain, heat_enabled,
    CASE WHEN added OR metrics IS NULL THEN {{default_metrics}} ELSE metrics END AS enabled,
    unnest({{metric_catalog}}) AS metric, unnest(generate_series(1, {{metric_count}})) AS k
  FROM ({{module_entries}})
  WHERE grain IN ('channel', 'creative', 'daypart', 'weekday', 'channel_daypart', 'channel_creative'))
WHERE list_contains(enabled, metric)
