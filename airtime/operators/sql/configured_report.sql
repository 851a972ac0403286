-- Every tenant's configured report as one long table.
SELECT c.client_id, 'kpis' AS module_id, m.position, 'total' AS grain, NULL::VARCHAR AS station,
  NULL::VARCHAR AS creative, NULL::VARCHAR AS daypart, NULL::INT AS day_order, NULL::DATE AS air_date,
  c.kpi AS metric, c.position AS metric_position, c.value, NULL::DOUBLE AS heat
FROM ({{kpi_cards}}) c JOIN ({{module_entries}}) m ON m.client_id = c.client_id AND m.module_id = 'kpis'
UNION ALL
SELECT s.client_id, 'dailyChart', m.position, 'daily', NULL, NULL, NULL, NULL, s.air_date,
  s.metric, s.metric_position, s.value, NULL
FROM ({{daily_chart_series}}) s JOIN ({{module_entries}}) m ON m.client_id = s.client_id AND m.module_id = 'dailyChart'
UNION ALL
SELECT r.client_id, sel.module_id, sel.position, r.grain, r.station, r.creative, r.daypart, r.day_order, NULL,
  sel.metric, sel.metric_position,
  CASE sel.metric WHEN 'spend' THEN r.spend WHEN 'impressions' THEN r.impressions
    WHEN 'responses' THEN r.responses WHEN 'conversions' THEN r.conversions WHEN 'revenue' THEN r.revenue
    WHEN 'cpr' THEN r.cpr WHEN 'cpc' THEN r.cpc WHEN 'roas' THEN r.roas WHEN 'cpm' THEN r.cpm
    WHEN 'spotCount' THEN CAST(r.spot_count AS DOUBLE) ELSE r.resp_conv_rate END,
  CASE WHEN sel.heat_enabled THEN CASE sel.metric WHEN 'conversions' THEN h.conversions_heat
    WHEN 'revenue' THEN h.revenue_heat WHEN 'cpc' THEN h.cpc_heat END END
FROM ({{shown_rows}}) r
JOIN ({{metric_selection}}) sel ON sel.client_id = r.client_id AND sel.grain = r.grain
JOIN ({{heat_scores}}) h ON h.client_id = r.client_id AND h.grain = r.grain
  AND h.station IS NOT DISTINCT FROM r.station AND h.creative IS NOT DISTINCT FROM r.creative
  AND h.daypart IS NOT DISTINCT FROM r.daypart AND h.day_order IS NOT DISTINCT FROM r.day_order
