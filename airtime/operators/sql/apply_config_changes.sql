-- Snapshot after applying the latest accepted change per tenant.
WITH acc AS (
  SELECT DISTINCT * FROM config_changes
  WHERE role = 'admin' AND client_id IS NOT NULL AND client_id <> '' AND {{json_object:layout_json}}
    {{change_filter}}),
w AS (SELECT client_id, changed_at, layout_json FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, seq DESC) AS rn FROM acc)
  WHERE rn = 1)
SELECT coalesce(c.id, md5(w.client_id)) AS id, coalesce(c.client_id, w.client_id) AS client_id,
  CASE WHEN w.client_id IS NOT NULL THEN w.layout_json ELSE c.layout_json END AS layout_json,
  CASE WHEN w.client_id IS NOT NULL THEN w.changed_at ELSE c.updated_at END AS updated_at,
  coalesce(c.created_at, w.changed_at) AS created_at
FROM dashboard_configs c FULL OUTER JOIN w ON c.client_id = w.client_id
