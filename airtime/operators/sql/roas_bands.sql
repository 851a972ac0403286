SELECT client_id, grain, station, creative, daypart, day_order, roas,
  CASE WHEN roas < 0.5 THEN 'very_low' WHEN roas < 0.8 THEN 'low' WHEN roas < 1.2 THEN 'neutral'
       WHEN roas < 2.0 THEN 'good' ELSE 'excellent' END AS band,
  CASE WHEN roas >= 0.5 AND roas < 0.8 THEN (roas - 0.5) / 0.3
       WHEN roas >= 1.2 AND roas < 2.0 THEN (roas - 1.2) / 0.8 END AS band_position
FROM ({{breakdowns}})
