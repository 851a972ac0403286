-- Per tenant, the backfilled module list: first saved module, missing defaults, the rest.
SELECT client_id, list_concat(mods[1:1],
    list_transform(list_filter({{default_modules}},
        lambda d: NOT coalesce(list_contains(list_transform(mods, lambda x: x.id), d), false)),
      lambda d: {'id': d, 'added': true, 'visible': true, 'heat_off': false,
                 'metrics': NULL::VARCHAR[], 'kpis': NULL::VARCHAR[], 'daily': NULL::VARCHAR[]}),
    mods[2:]) AS lst
FROM (SELECT client_id, list_transform(json_extract(layout_json, '$.modules[*]'), lambda x: {
    'id': CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN json_extract_string(x, '$.id') END,
    'added': false,
    'visible': coalesce(json_type(x, '$.visible') = 'BOOLEAN' AND json_extract(x, '$.visible')::VARCHAR = 'true', false),
    'heat_off': coalesce(json_type(x, '$.heatmapEnabled') = 'BOOLEAN' AND json_extract(x, '$.heatmapEnabled')::VARCHAR = 'false', false),
    'metrics': CASE WHEN json_type(x, '$.enabledMetrics') = 'ARRAY' THEN json_extract_string(x, '$.enabledMetrics[*]') END,
    'kpis': CASE WHEN json_type(x, '$.enabledKpis') = 'ARRAY' THEN json_extract_string(x, '$.enabledKpis[*]') END,
    'daily': CASE WHEN json_type(x, '$.enabledDailyMetrics') = 'ARRAY' THEN json_extract_string(x, '$.enabledDailyMetrics[*]') END
  }) AS mods
  FROM ({{resolve_layouts}}))
