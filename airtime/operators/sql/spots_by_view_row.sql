-- One row per spot and rollup row it counts in; day is the spot's own air date.
SELECT client_id, k.*, air_date AS day, ingested_at, spend, impressions, responses, conversions, revenue
FROM (SELECT client_id, air_date, ingested_at, spend, impressions, responses, conversions, revenue, unnest([
    {'grain': 'total', 'station': NULL, 'creative': NULL, 'daypart': NULL, 'day_order': NULL, 'key_date': NULL, 'counts': true},
    {'grain': 'channel', 'station': station, 'creative': NULL, 'daypart': NULL, 'day_order': NULL, 'key_date': NULL,
     'counts': station NOT IN ('', 'Unknown')},
    {'grain': 'creative', 'station': NULL, 'creative': creative, 'daypart': NULL, 'day_order': NULL, 'key_date': NULL,
     'counts': creative NOT IN ('', 'Unknown')},
    {'grain': 'daypart', 'station': NULL, 'creative': NULL, 'daypart': daypart, 'day_order': NULL, 'key_date': NULL,
     'counts': daypart NOT IN ('', 'Unknown')},
    {'grain': 'weekday', 'station': NULL, 'creative': NULL, 'daypart': NULL, 'day_order': CAST(dayofweek(air_date) AS INT),
     'key_date': NULL, 'counts': air_date IS NOT NULL},
    {'grain': 'channel_daypart', 'station': station, 'creative': NULL, 'daypart': daypart, 'day_order': NULL, 'key_date': NULL,
     'counts': station NOT IN ('', 'Unknown') AND daypart NOT IN ('', 'Unknown')},
    {'grain': 'channel_creative', 'station': station, 'creative': creative, 'daypart': NULL, 'day_order': NULL, 'key_date': NULL,
     'counts': station NOT IN ('', 'Unknown') AND creative NOT IN ('', 'Unknown')},
    {'grain': 'daily', 'station': NULL, 'creative': NULL, 'daypart': NULL, 'day_order': NULL, 'key_date': air_date,
     'counts': air_date IS NOT NULL}]) AS k FROM spots)
WHERE k.counts
