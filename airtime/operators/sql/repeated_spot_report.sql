-- Spot ids delivered more than once: copies, distinct versions, first and last arrival.
SELECT spot_id, SUM(n) AS copies, COUNT(*) AS versions, MIN(ingested_at) AS first_ingested_at,
  MAX(ingested_at) AS last_ingested_at
FROM (SELECT *, COUNT(*) AS n FROM spot_logs GROUP BY ALL)
GROUP BY spot_id HAVING SUM(n) > 1
