-- The latest version of each spot among delivered rows and uploaded sheet rows.
SELECT spot_id, client_id, {{date:spot_date}} AS air_date, station, creative, daypart, {{measure:cost}} AS spend,
  {{measure:impressions}} AS impressions, {{measure:responses}} AS responses, {{measure:sale}} AS conversions,
  {{measure:action_revenue}} AS revenue, source, version_at
FROM (SELECT *, row_number() OVER (PARTITION BY spot_id ORDER BY version_at DESC, source DESC, spot_date DESC NULLS LAST,
        station DESC NULLS LAST, creative DESC NULLS LAST, daypart DESC NULLS LAST, cost DESC NULLS LAST,
        impressions DESC NULLS LAST, responses DESC NULLS LAST, sale DESC NULLS LAST, action_revenue DESC NULLS LAST,
        client_id DESC NULLS LAST) AS place
      FROM (SELECT spot_id, client_id, spot_date, station, creative, daypart, cost, impressions, responses, sale, action_revenue,
              'delivered' AS source, ingested_at AS version_at FROM spot_logs
            UNION ALL
            SELECT spot_id, client_id, spot_date, station, creative, daypart, cost, impressions, responses, sale, action_revenue,
              'uploaded', uploaded_at FROM spot_sheet_rows WHERE spot_id IS NOT NULL))
WHERE place = 1
