-- Rollup rows as of the end of the window for the groups its new spots fall in.
WITH touched AS (
  SELECT client_id, 'total' AS grain, NULL::VARCHAR AS station, NULL::VARCHAR AS creative, NULL::VARCHAR AS daypart, NULL::INT AS day_order, NULL::DATE AS air_date FROM spots WHERE ingested_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND true
  UNION SELECT client_id, 'channel' AS grain, station, NULL, NULL, NULL, NULL FROM spots WHERE ingested_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND coalesce(station NOT IN ('', 'Unknown'), false)
  UNION SELECT client_id, 'creative' AS grain, NULL, creative, NULL, NULL, NULL FROM spots WHERE ingested_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND coalesce(creative NOT IN ('', 'Unknown'), false)
  UNION SELECT client_id, 'daypart' AS grain, NULL, NULL, daypart, NULL, NULL FROM spots WHERE ingested_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND coalesce(daypart NOT IN ('', 'Unknown'), false)
  UNION SELECT client_id, 'weekday' AS grain, NULL, NULL, NULL, CAST(dayofweek(air_date) AS INT), NULL FROM spots WHERE ingested_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND air_date IS NOT NULL
  UNION SELECT client_id, 'channel_daypart' AS grain, station, NULL, daypart, NULL, NULL FROM spots WHERE ingested_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND coalesce(station NOT IN ('', 'Unknown'), false) AND coalesce(daypart NOT IN ('', 'Unknown'), false)
  UNION SELECT client_id, 'channel_creative' AS grain, station, creative, NULL, NULL, NULL FROM spots WHERE ingested_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND coalesce(station NOT IN ('', 'Unknown'), false) AND coalesce(creative NOT IN ('', 'Unknown'), false)
  UNION SELECT client_id, 'daily' AS grain, NULL, NULL, NULL, NULL, air_date FROM spots WHERE ingested_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND air_date IS NOT NULL)
SELECT a.* FROM ({{all_rollups}}) a SEMI JOIN touched k
  ON a.client_id = k.client_id AND a.grain = k.grain AND a.station IS NOT DISTINCT FROM k.station
  AND a.creative IS NOT DISTINCT FROM k.creative AND a.daypart IS NOT DISTINCT FROM k.daypart
  AND a.day_order IS NOT DISTINCT FROM k.day_order AND a.air_date IS NOT DISTINCT FROM k.air_date
