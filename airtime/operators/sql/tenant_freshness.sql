-- Per tenant: spot rows, latest spot arrival and air date, latest stored payload.
SELECT i.client_id, coalesce(s.spot_rows, 0) AS spot_rows, s.latest_spot_arrival, s.latest_air_date,
  p.latest_payload_fetch
FROM (SELECT client_id FROM tenants UNION SELECT client_id FROM spot_logs
      UNION SELECT client_id FROM report_payloads) i
LEFT JOIN (SELECT client_id, COUNT(*) AS spot_rows, MAX(ingested_at) AS latest_spot_arrival,
             MAX(air_date) AS latest_air_date FROM spots GROUP BY client_id) s USING (client_id)
LEFT JOIN (SELECT client_id, MAX(fetched_at) AS latest_payload_fetch FROM report_payloads
           GROUP BY client_id) p USING (client_id)
