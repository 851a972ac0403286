-- The largest tenant's clean spots, oldest first, numbered and cut at 10000 rows.
SELECT CAST(row_no AS INT) AS row_no, spot_id, client_id, air_date, station, creative, daypart,
  spend, impressions, responses, conversions, revenue, ingested_at
FROM (SELECT *, row_number() OVER (ORDER BY air_date NULLS LAST, spot_id, ingested_at,
        client_id NULLS FIRST, station NULLS FIRST, creative NULLS FIRST, daypart NULLS FIRST,
        spend, impressions, responses, conversions, revenue) AS row_no
      FROM spots
      WHERE client_id = (SELECT client_id FROM spot_logs GROUP BY client_id
                         ORDER BY count(*) DESC, client_id LIMIT 1))
WHERE row_no <= 10000
