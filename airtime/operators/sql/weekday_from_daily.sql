SELECT * FROM ({{payload_weekdays}})
