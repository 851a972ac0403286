SELECT id, client_id, layout_json, updated_at, created_at FROM dashboard_configs
WHERE client_id NOT IN (SELECT client_id FROM config_resets)
