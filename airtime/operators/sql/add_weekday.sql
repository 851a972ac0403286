SELECT DISTINCT air_date, CAST(dayofweek(air_date) AS INT) AS day_order, dayname(air_date) AS day_name
FROM spots WHERE air_date IS NOT NULL
