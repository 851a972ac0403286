-- Per tenant: creatives and spend outside the top 40 a creative heat map shows.
SELECT client_id, COUNT(*) AS creatives, count_if(position > 40) AS hidden_creatives,
  SUM(spend) AS total_spend, coalesce(SUM(CASE WHEN position > 40 THEN spend END), 0.0) AS hidden_spend,
  CASE WHEN SUM(spend) <> 0 THEN coalesce(SUM(CASE WHEN position > 40 THEN spend END), 0.0) / SUM(spend) END AS hidden_spend_share
FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY spend DESC, creative) AS position
      FROM ({{creative_report}}))
GROUP BY client_id
