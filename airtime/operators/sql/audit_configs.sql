-- Every broken configuration rule in saved configs and change requests.
WITH rec AS (
  SELECT 'config' AS source, id AS ref, client_id, layout_json FROM dashboard_configs
  UNION ALL SELECT 'change', CAST(seq AS VARCHAR), client_id, layout_json FROM config_changes),
p AS (
  SELECT source, ref, client_id, {{modules_array:layout_json}} AS ok,
    CASE WHEN {{modules_array:layout_json}} THEN json_extract(layout_json, '$.modules[*]') END AS mods
  FROM rec),
f AS (
  SELECT *, list_filter(mods, lambda x: json_extract_string(x, '$.id') = 'kpis')[1] AS k,
    list_filter(mods, lambda x: json_extract_string(x, '$.id') = 'dailyChart')[1] AS d
  FROM p)
SELECT DISTINCT source, ref, client_id, rule FROM (
  SELECT source, ref, client_id, 'missing_client' AS rule FROM f WHERE client_id IS NULL OR client_id = ''
  UNION ALL SELECT source, ref, client_id, 'missing_layout' FROM f WHERE NOT ok
  UNION ALL SELECT source, ref, client_id, 'kpi_count' FROM f
    WHERE json_type(k, '$.enabledKpis') = 'ARRAY' AND (json_array_length(k, '$.enabledKpis') < 2 OR json_array_length(k, '$.enabledKpis') > 6)
  UNION ALL SELECT source, ref, client_id, 'daily_metric_count' FROM f
    WHERE json_type(d, '$.enabledDailyMetrics') = 'ARRAY' AND (json_array_length(d, '$.enabledDailyMetrics') < 1 OR json_array_length(d, '$.enabledDailyMetrics') > 2))
