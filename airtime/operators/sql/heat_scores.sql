-- Heat of conversions, revenue and cost per conversion on every shown row.
SELECT s.client_id, s.grain, station, creative, daypart, day_order,
  least(1.0, greatest(0.0, least(1.0, conversions / greatest(1.0, mc)))) AS conversions_heat,
  least(1.0, greatest(0.0, least(1.0, revenue / greatest(1.0, mr)))) AS revenue_heat,
  least(1.0, greatest(0.0, 1 - least(1.0, cpc / greatest(1.0, mp)))) AS cpc_heat
FROM ({{shown_rows}}) s JOIN (
  SELECT client_id, grain, greatest(0.0, max(conversions)) AS mc, greatest(0.0, max(revenue)) AS mr,
    greatest(0.0, max(cpc)) AS mp FROM ({{shown_rows}}) GROUP BY client_id, grain) m
  ON s.client_id = m.client_id AND s.grain = m.grain
