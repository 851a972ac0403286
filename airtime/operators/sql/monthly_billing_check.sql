-- Per tenant, station and month: spots billed once at their latest cost, beside all delivered rows.
SELECT client_id, station, month, CAST(coalesce(SUM(billed), 0) AS DOUBLE) AS billed_spend,
  count_if(is_billed) AS billed_spots, CAST(coalesce(SUM(reported), 0) AS DOUBLE) AS reported_spend,
  count_if(NOT is_billed) AS reported_spots
FROM (SELECT client_id, station, CAST(date_trunc('month', air_date) AS DATE) AS month,
        spend AS billed, NULL AS reported, true AS is_billed FROM ({{upsert_spot_versions}})
      UNION ALL
      SELECT client_id, station, CAST(date_trunc('month', air_date) AS DATE), NULL, spend, false FROM spots)
GROUP BY client_id, station, month
