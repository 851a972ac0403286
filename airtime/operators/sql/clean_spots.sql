-- Clean spots from raw spot_logs: parsed air date and five decimal measures.
SELECT
  spot_id,
  client_id,
  CASE
    WHEN regexp_full_match(t, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})') THEN
      CASE WHEN CAST(regexp_extract(t, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 3) AS INT) >= 1 THEN
      CAST(make_date(CAST(regexp_extract(t, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 3) AS INT), 1, 1)
           + to_months(CAST(regexp_extract(t, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 1) AS INT) - 1)
           + to_days(CAST(regexp_extract(t, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 2) AS INT) - 1) AS DATE) END
    WHEN regexp_full_match(t, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') THEN
      CASE WHEN CAST(regexp_extract(t, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INT) >= 1 THEN
      CAST(make_date(CAST(regexp_extract(t, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INT), 1, 1)
           + to_months(CAST(regexp_extract(t, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INT) - 1)
           + to_days(CAST(regexp_extract(t, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INT) - 1) AS DATE) END
    WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(t, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN
      COALESCE(CAST(try_strptime(t, '%b %d, %Y') AS DATE), CAST(try_strptime(t, '%B %d, %Y') AS DATE))
  END AS air_date,
  station, creative, daypart,
  {{measure:cost}} AS spend,
  {{measure:impressions}} AS impressions,
  {{measure:responses}} AS responses,
  {{measure:sale}} AS conversions,
  {{measure:action_revenue}} AS revenue,
  ingested_at
FROM (SELECT *, regexp_replace(spot_date, '^\s+|\s+$', '', 'g') AS t FROM spot_logs)
