SELECT seq, client_id, changed_at, reason FROM (
  SELECT DISTINCT seq, client_id, changed_at,
    CASE WHEN role IS DISTINCT FROM 'admin' THEN 'not_admin'
         WHEN client_id IS NULL OR client_id = '' THEN 'missing_client'
         WHEN NOT {{json_object:layout_json}} THEN 'missing_layout' END AS reason
  FROM config_changes)
WHERE reason IS NOT NULL
