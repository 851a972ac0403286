-- The configured report with the place at which each row is displayed.
WITH report AS (SELECT *, max(CASE WHEN metric_position = 1 AND grain <> 'daily' THEN value END) OVER (
    PARTITION BY client_id, module_id, station, creative, daypart, day_order) AS lead_value FROM ({{configured_report}}))
SELECT client_id, module_id, position,
  CAST(CASE module_id WHEN 'kpis' THEN metric_position ELSE dense_rank() OVER (PARTITION BY client_id, module_id
    ORDER BY lead_value DESC, air_date, station NULLS FIRST, creative NULLS FIRST, daypart NULLS FIRST, day_order) END AS INT) AS row_position,
  grain, station, creative, daypart, day_order, air_date, metric, metric_position, value, heat
FROM report
