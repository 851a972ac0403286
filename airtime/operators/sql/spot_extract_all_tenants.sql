-- Every tenant's clean spots, oldest first and numbered.
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY air_date NULLS LAST, spot_id, ingested_at,
    station NULLS FIRST, creative NULLS FIRST, daypart NULLS FIRST, spend, impressions, responses, conversions, revenue) AS row_no,
  spot_id, air_date, station, creative, daypart, spend, impressions, responses, conversions, revenue, ingested_at
FROM spots
