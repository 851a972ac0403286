-- Each tenant's 40 highest-spend creatives.
SELECT client_id, creative, position, spend, impressions, responses, conversions, revenue,
  spot_count, cpm, cpc, cpr, roas, resp_conv_rate
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY client_id ORDER BY spend DESC, creative) AS INT) AS position
      FROM ({{creative_report}}))
WHERE position <= 40
