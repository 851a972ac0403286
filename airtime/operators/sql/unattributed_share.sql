WITH x AS (
  SELECT client_id, spend,
    NOT coalesce(station NOT IN ('', 'Unknown'), false) AS ex_station,
    NOT coalesce(creative NOT IN ('', 'Unknown'), false) AS ex_creative,
    NOT coalesce(daypart NOT IN ('', 'Unknown'), false) AS ex_daypart,
    air_date IS NULL AS ex_air_date
  FROM spots),
t AS (SELECT client_id, SUM(spend) AS total FROM x GROUP BY client_id),
d AS (
  SELECT client_id, 'station' AS dimension, SUM(CASE WHEN ex_station THEN spend ELSE 0 END) AS es, count_if(ex_station) AS n FROM x GROUP BY client_id
  UNION ALL SELECT client_id, 'creative', SUM(CASE WHEN ex_creative THEN spend ELSE 0 END), count_if(ex_creative) FROM x GROUP BY client_id
  UNION ALL SELECT client_id, 'daypart', SUM(CASE WHEN ex_daypart THEN spend ELSE 0 END), count_if(ex_daypart) FROM x GROUP BY client_id
  UNION ALL SELECT client_id, 'air_date', SUM(CASE WHEN ex_air_date THEN spend ELSE 0 END), count_if(ex_air_date) FROM x GROUP BY client_id)
SELECT d.client_id, dimension, CAST(es AS DOUBLE) AS excluded_spend, CAST(n AS BIGINT) AS excluded_spots,
  CAST(total AS DOUBLE) AS total_spend,
  CASE WHEN total <> 0 THEN CAST(es AS DOUBLE) / CAST(total AS DOUBLE) END AS spend_share
FROM d JOIN t USING (client_id)
