-- Each tenant's saved layout when it has a 'modules' array, else the server default.
SELECT i.client_id,
  CASE WHEN coalesce(c.ok, false) THEN 'saved' ELSE 'default' END AS source,
  CASE WHEN coalesce(c.ok, false) THEN c.layout_json ELSE {{default_layout}} END AS layout_json
FROM (SELECT client_id FROM tenants UNION SELECT client_id FROM dashboard_configs) i
LEFT JOIN (SELECT client_id, layout_json, {{modules_array:layout_json}} AS ok FROM dashboard_configs) c
  USING (client_id)
