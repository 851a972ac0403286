-- Export text of every breakdown row in fixed US formats.
SELECT client_id, grain, station, creative, daypart, day_order,
  {{money0:spend}} AS spend_text, {{money0:revenue}} AS revenue_text,
  {{ratio:spend:impressions:2:money:1000}} AS cpm_text,
  {{ratio:spend:conversions:2:money:1}} AS cpc_text,
  {{ratio:spend:responses:2:money:1}} AS cpr_text,
  {{ratio:revenue:spend:2:times:1}} AS roas_text,
  {{grouped:impressions}} AS impressions_text, {{grouped:responses}} AS responses_text,
  {{grouped:conversions}} AS conversions_text, {{grouped:spot_count_d}} AS spot_count_text,
  {{ratio:conversions:responses:1:percent:100}} AS resp_conv_rate_text
FROM (SELECT *, CAST(spot_count AS DECIMAL(20, 0)) AS spot_count_d FROM ({{exact_breakdowns}}))
