SELECT client_id, air_date, 'All' AS station, 'All' AS creative, 'All' AS daypart,
  spend, impressions, responses, conversions, revenue
FROM ({{daily_totals}})
