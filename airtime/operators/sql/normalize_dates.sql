-- Every distinct raw air-date text with its parsed date.
SELECT DISTINCT r.spot_date AS raw, s.air_date
FROM (SELECT DISTINCT spot_date FROM spot_logs) r
JOIN (SELECT DISTINCT spot_date, air_date FROM (SELECT spot_date, air_date FROM ({{clean_spots_with_text}}))) s
  ON r.spot_date IS NOT DISTINCT FROM s.spot_date
