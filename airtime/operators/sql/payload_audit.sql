-- Per payload: loadability, missing arrays, weekday rebuild and incomplete elements.
SELECT payload_id, client_id, valid AS valid_json, has_kpis,
  CASE WHEN has_kpis THEN list_filter(['byChannel', 'byCreative', 'byDaypart', 'byDayOfWeek',
      'channelByDaypart', 'channelByCreative', 'daily'],
    lambda k: json_type(CASE WHEN json_valid(body) THEN body END, '$.data.' || k) IS DISTINCT FROM 'ARRAY') END AS missing_arrays,
  has_kpis AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data.byDayOfWeek') IS DISTINCT FROM 'ARRAY' AS weekday_from_daily,
  CASE WHEN has_kpis THEN CAST(coalesce(n, 0) AS INT) END AS incomplete_elements
FROM (SELECT *, valid AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.data.kpis') = 'OBJECT', false) AS has_kpis
      FROM (SELECT *, {{json_object:body}} AS valid FROM report_payloads)) p
LEFT JOIN (SELECT payload_id AS pid, count(*) AS n FROM ({{payload_elements}})
           WHERE spend IS NULL OR impressions IS NULL OR responses IS NULL OR conversions IS NULL
              OR revenue IS NULL OR spot_count IS NULL
           GROUP BY payload_id) x ON x.pid = p.payload_id
