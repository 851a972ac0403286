-- Largest shown value per tenant, grain and metric, floored at zero.
UNPIVOT (
  SELECT client_id, grain,
    greatest(0.0, coalesce(max(spend), 0.0)) AS "spend", greatest(0.0, coalesce(max(impressions), 0.0)) AS "impressions",
    greatest(0.0, coalesce(max(responses), 0.0)) AS "responses", greatest(0.0, coalesce(max(conversions), 0.0)) AS "conversions",
    greatest(0.0, coalesce(max(revenue), 0.0)) AS "revenue", greatest(0.0, coalesce(max(cpr), 0.0)) AS "cpr",
    greatest(0.0, coalesce(max(cpc), 0.0)) AS "cpc", greatest(0.0, coalesce(max(roas), 0.0)) AS "roas",
    greatest(0.0, coalesce(max(cpm), 0.0)) AS "cpm", greatest(0.0, coalesce(max(CAST(spot_count AS DOUBLE)), 0.0)) AS "spotCount",
    greatest(0.0, coalesce(max(resp_conv_rate), 0.0)) AS "respConvRate"
  FROM ({{shown_rows}}) GROUP BY client_id, grain)
ON "spend", "impressions", "responses", "conversions", "revenue", "cpr", "cpc", "roas", "cpm", "spotCount", "respConvRate"
INTO NAME metric VALUE max_value
