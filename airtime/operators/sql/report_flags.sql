SELECT client_id, count_if(grain = 'creative') > 1 AS multiple_creatives,
  count_if(grain = 'daily') = 0 AS no_daily_rows
FROM ({{all_rollups}}) GROUP BY client_id
