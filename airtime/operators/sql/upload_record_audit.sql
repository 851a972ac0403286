-- Per upload: how its records fared, and the earliest earlier identical upload.
WITH r AS (
  SELECT upload_id, blank, len(raw_cells) AS n_cells, {{cell:1}} AS d_text, {{cell:5}} AS c5,
    {{cell:6}} AS c6, {{cell:7}} AS c7, {{cell:8}} AS c8, {{cell:9}} AS c9
  FROM ({{upload_records}})),
f AS (SELECT client_id, csv_text, min(upload_id) AS first_id FROM spot_uploads GROUP BY ALL)
SELECT u.upload_id, u.client_id,
  CAST(count_if(NOT r.blank) AS INT) AS data_records,
  CAST(count_if(r.blank) AS INT) AS blank_records,
  CAST(count_if(NOT r.blank AND r.n_cells < 9) AS INT) AS short_records,
  CAST(count_if(NOT r.blank AND r.n_cells > 9) AS INT) AS long_records,
  CAST(count_if(NOT r.blank AND coalesce(regexp_replace(d_text, '^\s+|\s+$', '', 'g') <> '', false)
                AND {{date:d_text}} IS NULL) AS INT) AS bad_dates,
  CAST(count_if(NOT r.blank AND ({{junk:c5}} OR {{junk:c6}} OR {{junk:c7}} OR {{junk:c8}} OR {{junk:c9}})) AS INT) AS junk_measures,
  any_value(CASE WHEN f.first_id < u.upload_id THEN f.first_id END) AS repeat_of
FROM spot_uploads u
LEFT JOIN r ON r.upload_id = u.upload_id
JOIN f ON f.client_id = u.client_id AND f.csv_text = u.csv_text
GROUP BY u.upload_id, u.client_id
