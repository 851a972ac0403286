-- Breakdown rows a report shows: all but creatives, and the top 40 creatives.
SELECT * FROM ({{breakdowns}}) WHERE grain <> 'creative'
UNION ALL
SELECT * EXCLUDE (pos) FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY spend DESC, creative) AS pos
  FROM ({{breakdowns}}) WHERE grain = 'creative') WHERE pos <= 40
