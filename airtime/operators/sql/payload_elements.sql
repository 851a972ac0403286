-- Elements of the seven rollup arrays of every loadable payload, one row each.
SELECT payload_id, client_id, grain, e,
  CASE WHEN json_type(e, '$.spend') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.spend') AS DOUBLE) END AS spend, CASE WHEN json_type(e, '$.impressions') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.impressions') AS DOUBLE) END AS impressions, CASE WHEN json_type(e, '$.responses') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.responses') AS DOUBLE) END AS responses,
  CASE WHEN json_type(e, '$.conversions') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.conversions') AS DOUBLE) END AS conversions, CASE WHEN json_type(e, '$.revenue') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.revenue') AS DOUBLE) END AS revenue, CASE WHEN json_type(e, '$.spot_count') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.spot_count') AS DOUBLE) END AS spot_count,
  json_extract_string(e, '$.Date') AS date_text
FROM (
  WITH loadable AS (SELECT * FROM report_payloads
                    WHERE {{json_object:body}} AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data.kpis') = 'OBJECT')
  SELECT payload_id, client_id, 'channel' AS grain, unnest(coalesce(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.byChannel[*]'), [])) AS e FROM loadable
  UNION ALL SELECT payload_id, client_id, 'creative' AS grain, unnest(coalesce(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.byCreative[*]'), [])) AS e FROM loadable
  UNION ALL SELECT payload_id, client_id, 'daypart' AS grain, unnest(coalesce(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.byDaypart[*]'), [])) AS e FROM loadable
  UNION ALL SELECT payload_id, client_id, 'weekday' AS grain, unnest(coalesce(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.byDayOfWeek[*]'), [])) AS e FROM loadable
  UNION ALL SELECT payload_id, client_id, 'channel_daypart' AS grain, unnest(coalesce(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.channelByDaypart[*]'), [])) AS e FROM loadable
  UNION ALL SELECT payload_id, client_id, 'channel_creative' AS grain, unnest(coalesce(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.channelByCreative[*]'), [])) AS e FROM loadable
  UNION ALL SELECT payload_id, client_id, 'daily' AS grain, unnest(coalesce(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.daily[*]'), [])) AS e FROM loadable)
