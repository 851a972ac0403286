-- What each quarterly refresh adds to and replaces in the stored views.
WITH arrived AS (
  SELECT *, CASE WHEN arrived_at = date_trunc('quarter', arrived_at) THEN arrived_at ELSE date_trunc('quarter', arrived_at) + INTERVAL 3 MONTH END AS run_at
  FROM (SELECT *, ingested_at AT TIME ZONE 'UTC' AS arrived_at FROM ({{spots_by_view_row}}))),
touched AS (
  SELECT run_at, grain, sum(spend) AS spend, count(*) AS n,
    min(run_at) OVER (PARTITION BY client_id, grain, station, creative, daypart, day_order, key_date) = run_at AS is_new
  FROM arrived GROUP BY client_id, grain, station, creative, daypart, day_order, key_date, run_at),
runs AS (SELECT unnest(generate_series(min(run_at), max(run_at), INTERVAL 3 MONTH)) AS run_at FROM arrived),
changes AS (
  SELECT r.run_at, g.grain, coalesce(any_value(s.n), 0) AS new_spots, count(*) FILTER (t.is_new) AS added_rows,
    count(*) FILTER (NOT t.is_new) AS replaced_rows, coalesce(sum(t.spend), 0) AS spend
  FROM runs r CROSS JOIN (SELECT DISTINCT unnest(['total', 'channel', 'creative', 'daypart', 'weekday', 'channel_daypart',
                                                  'channel_creative', 'daily']) AS grain) g
  LEFT JOIN (SELECT run_at, count(*) AS n FROM arrived WHERE grain = 'total' GROUP BY run_at) s ON s.run_at = r.run_at
  LEFT JOIN touched t ON t.run_at = r.run_at AND t.grain = g.grain
  GROUP BY r.run_at, g.grain)
SELECT run_at, grain, CAST(new_spots AS BIGINT) AS new_spots, added_rows, replaced_rows,
  CAST(sum(added_rows) OVER so_far AS BIGINT) AS stored_rows, CAST(sum(spend) OVER so_far AS DOUBLE) AS stored_spend
FROM changes WINDOW so_far AS (PARTITION BY grain ORDER BY run_at)
