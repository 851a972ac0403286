-- Each tenant's KPI cards in saved order.
SELECT c.client_id, c.position, c.kpi, v.label, v.value
FROM (
  SELECT client_id, module_position, kpi, CAST(row_number() OVER (PARTITION BY client_id ORDER BY j) AS INT) AS position
  FROM (SELECT client_id, position AS module_position,
          unnest(CASE WHEN added OR kpis IS NULL THEN {{default_kpis}} ELSE kpis END) AS kpi,
          unnest(generate_series(1, len(CASE WHEN added OR kpis IS NULL THEN {{default_kpis}} ELSE kpis END))) AS j
        FROM ({{module_entries}}) WHERE module_id = 'kpis')
  WHERE list_contains({{kpi_keys}}, kpi)) c
JOIN ({{kpi_values}}) v ON v.client_id = c.client_id AND v.kpi = c.kpi
