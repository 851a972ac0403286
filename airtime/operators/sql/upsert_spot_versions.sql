-- Latest delivered version of every spot id.
SELECT spot_id, client_id, air_date, station, creative, daypart, spend, impressions, responses,
  conversions, revenue, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY spot_id ORDER BY ingested_at DESC,
        spot_date DESC NULLS LAST, station DESC NULLS LAST, creative DESC NULLS LAST,
        daypart DESC NULLS LAST, cost DESC NULLS LAST, raw_impressions DESC NULLS LAST,
        raw_responses DESC NULLS LAST, sale DESC NULLS LAST, action_revenue DESC NULLS LAST,
        client_id DESC NULLS LAST) AS rn
      FROM ({{clean_spots_with_text}}))
WHERE rn = 1
