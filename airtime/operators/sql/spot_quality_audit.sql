-- Per tenant: raw rows cleaning loses detail on.
WITH c AS (SELECT *, regexp_replace(spot_date, '^\s+|\s+$', '', 'g') AS tdate FROM ({{clean_spots_with_text}})),
f AS (
  SELECT client_id,
    coalesce(tdate = '', true) AS no_date,
    NOT coalesce(tdate = '', true) AND air_date IS NULL AS bad_date,
    NOT coalesce(station NOT IN ('', 'Unknown'), false) AS unknown_station,
    NOT coalesce(creative NOT IN ('', 'Unknown'), false) AS unknown_creative,
    NOT coalesce(daypart NOT IN ('', 'Unknown'), false) AS unknown_daypart,
    ({{junk:cost}}) OR ({{junk:raw_impressions}}) OR ({{junk:raw_responses}}) OR ({{junk:sale}}) OR ({{junk:action_revenue}}) AS junk_measures
  FROM c),
d AS (SELECT client_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM spot_logs) GROUP BY client_id)
SELECT client_id, COUNT(*) AS rows, count_if(no_date) AS no_date, count_if(bad_date) AS bad_date,
  count_if(unknown_station) AS unknown_station, count_if(unknown_creative) AS unknown_creative,
  count_if(unknown_daypart) AS unknown_daypart, count_if(junk_measures) AS junk_measures,
  COUNT(*) - any_value(distinct_rows) AS repeated_rows
FROM f JOIN d USING (client_id) GROUP BY client_id
