SELECT upload_id, record_no, client_id, {{date:date_text}} AS air_date, station, creative, daypart,
  {{measure:cost}} AS spend, {{measure:impressions}} AS impressions, {{measure:responses}} AS responses,
  {{measure:sale}} AS conversions, {{measure:action_revenue}} AS revenue
FROM ({{read_spot_csv_rows}})
