-- The long rollup table of every loadable payload.
SELECT payload_id, client_id, 'total' AS grain, NULL::VARCHAR AS station, NULL::VARCHAR AS creative,
  NULL::VARCHAR AS daypart, NULL::INT AS day_order, NULL::VARCHAR AS day_name, NULL::DATE AS air_date,
  coalesce(ts, 0.0) AS spend, coalesce(ti, 0.0) AS impressions, coalesce(tr, 0.0) AS responses,
  coalesce(tc, 0.0) AS conversions, coalesce(tv, 0.0) AS revenue, NULL::BIGINT AS spot_count,
  {{date:ed}} AS earliest_date, {{date:ld}} AS latest_date
FROM (SELECT payload_id, client_id,
        CASE WHEN json_type(k, '$.total_spend') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(k, '$.total_spend') AS DOUBLE) END AS ts,
        CASE WHEN json_type(k, '$.total_impressions') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(k, '$.total_impressions') AS DOUBLE) END AS ti,
        CASE WHEN json_type(k, '$.total_responses') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(k, '$.total_responses') AS DOUBLE) END AS tr,
        CASE WHEN json_type(k, '$.total_conversions') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(k, '$.total_conversions') AS DOUBLE) END AS tc,
        CASE WHEN json_type(k, '$.total_revenue') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(k, '$.total_revenue') AS DOUBLE) END AS tv,
        json_extract_string(k, '$.earliest_date') AS ed, json_extract_string(k, '$.latest_date') AS ld
      FROM (SELECT payload_id, client_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.kpis') AS k FROM report_payloads
            WHERE {{json_object:body}} AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data.kpis') = 'OBJECT'))
UNION ALL
SELECT payload_id, client_id, grain,
  CASE WHEN grain IN ('channel', 'channel_daypart', 'channel_creative') THEN json_extract_string(e, '$.Station') END,
  CASE WHEN grain IN ('creative', 'channel_creative') THEN json_extract_string(e, '$.Creative') END,
  CASE WHEN grain IN ('daypart', 'channel_daypart') THEN json_extract_string(e, '$.Daypart') END,
  CASE WHEN grain = 'weekday' THEN TRY_CAST(json_extract_string(e, '$.day_order') AS INT) END,
  CASE WHEN grain = 'weekday' THEN json_extract_string(e, '$.day_name') END,
  CASE WHEN grain = 'daily' THEN {{date:date_text}} END,
  coalesce(spend, 0.0), coalesce(impressions, 0.0), coalesce(responses, 0.0), coalesce(conversions, 0.0),
  coalesce(revenue, 0.0), CAST(trunc(coalesce(spot_count, 0.0)) AS BIGINT), NULL, NULL
FROM ({{payload_elements}})
UNION ALL
SELECT w.payload_id, w.client_id, 'weekday', NULL, NULL, NULL, day_order, day_name, NULL,
  spend, impressions, responses, conversions, revenue, spot_count, NULL, NULL
FROM ({{payload_weekdays}}) w JOIN report_payloads p ON p.payload_id = w.payload_id
WHERE json_type(CASE WHEN json_valid(p.body) THEN p.body END, '$.data.byDayOfWeek') IS DISTINCT FROM 'ARRAY'
