-- Every data record of every upload (header excluded) with its cells, unquoted.
SELECT upload_id, client_id, csv_text, i AS record_index, rec,
  regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw_cells,
  list_bool_and(list_transform(regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda c: regexp_replace(CASE WHEN len(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                                  THEN replace(c[2:-2], '""', '"') ELSE c END,
                             '^\s+|\s+$', '', 'g') = '')) AS blank
FROM (SELECT upload_id, client_id, csv_text, i, recs[i] AS rec
      FROM (SELECT upload_id, client_id, csv_text, recs, unnest(generate_series(2, len(recs))) AS i
            FROM (SELECT *, regexp_extract_all(csv_text, '(?:"(?:[^"]|"")*"|[^"\r\n])+') AS recs
                  FROM spot_uploads)))
