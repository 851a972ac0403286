SELECT client_id, module_position, metric,
  CAST(row_number() OVER (PARTITION BY client_id ORDER BY j) AS INT) AS metric_position
FROM (
  SELECT client_id, module_position, metric, j,
    row_number() OVER (PARTITION BY client_id, metric ORDER BY j) AS nth
  FROM (SELECT client_id, position AS module_position,
          unnest(CASE WHEN added OR daily IS NULL THEN ['spend', 'impressions'] ELSE daily END) AS metric,
          unnest(generate_series(1, len(CASE WHEN added OR daily IS NULL THEN ['spend', 'impressions'] ELSE daily END))) AS j
        FROM ({{module_entries}}) WHERE module_id = 'dailyChart')
  WHERE metric IN ('spend', 'impressions', 'conversions', 'revenue', 'responses'))
WHERE nth = 1
