SELECT client_id, MIN(air_date) AS earliest_date, MAX(air_date) AS latest_date
FROM spots GROUP BY client_id
