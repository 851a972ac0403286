SELECT client_id, grain, day_order, air_date,
  CAST(row_number() OVER (PARTITION BY client_id, grain ORDER BY day_order NULLS LAST, air_date NULLS LAST) AS INT) AS position
FROM (SELECT client_id, grain, CASE WHEN grain = 'weekday' THEN day_order END AS day_order,
        CASE WHEN grain = 'daily' THEN air_date END AS air_date
      FROM ({{all_rollups}}) WHERE grain IN ('weekday', 'daily'))
