SELECT id AS config_id, client_id, valid AS layout_valid,
  CASE WHEN valid THEN CAST(json_array_length(layout_json, '$.modules') AS INT) END AS module_count,
  CASE WHEN valid THEN list_transform(json_extract(layout_json, '$.modules[*]'),
       lambda x: CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN json_extract_string(x, '$.id') END) END AS module_ids,
  updated_at, created_at
FROM (SELECT *, {{json_object:layout_json}} AND
        CASE WHEN json_valid(layout_json) THEN coalesce(json_type(layout_json, '$.modules') = 'ARRAY', false) ELSE false END AS valid
      FROM dashboard_configs)
