-- Each tenant's latest loadable payload.
SELECT client_id, max((fetched_at, payload_id))[1] AS fetched_at, max((fetched_at, payload_id))[2] AS payload_id
FROM report_payloads
WHERE {{json_object:body}} AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data.kpis') = 'OBJECT'
GROUP BY client_id
