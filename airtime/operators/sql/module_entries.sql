-- Visible modules per tenant (first entry of each known id), numbered in list order.
SELECT client_id, CAST(row_number() OVER (PARTITION BY client_id ORDER BY i) AS INT) AS position,
  module_id, grain,
  CASE WHEN module_id IN ('kpis', 'dailyChart', 'notes', 'image') THEN NULL
       ELSE added OR NOT heat_off END AS heat_enabled,
  added, metrics, kpis, daily
FROM (
  SELECT client_id, i, e.id AS module_id, e.added, e.visible, e.heat_off, e.metrics, e.kpis, e.daily,
    {{module_grain:e.id}} AS grain,
    row_number() OVER (PARTITION BY client_id, e.id ORDER BY i) AS nth
  FROM (SELECT client_id, i, lst[i] AS e
        FROM (SELECT client_id, lst, unnest(generate_series(1, len(lst))) AS i FROM ({{module_lists}}))))
WHERE nth = 1 AND module_id IN {{known_modules}} AND (added OR visible)
