-- Kept data records as nine raw text cells.
SELECT upload_id, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY record_index) AS INT) AS record_no,
  client_id,
  {{cell:1}} AS date_text, {{cell:2}} AS station, {{cell:3}} AS creative, {{cell:4}} AS daypart,
  {{cell:5}} AS cost, {{cell:6}} AS impressions, {{cell:7}} AS responses, {{cell:8}} AS sale,
  {{cell:9}} AS action_revenue
FROM ({{upload_records}}) WHERE NOT blank
