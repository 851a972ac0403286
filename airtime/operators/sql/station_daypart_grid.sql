-- Per tenant and station: one cell for every daypart of the tenant, ascending.
WITH pairs AS ({{channel_daypart_report}})
SELECT s.client_id, s.station, list(struct_pack(daypart := d.daypart, spend := p.spend, impressions := p.impressions,
    responses := p.responses, conversions := p.conversions, revenue := p.revenue, spot_count := p.spot_count,
    cpm := p.cpm, cpc := p.cpc, cpr := p.cpr, roas := p.roas, resp_conv_rate := p.resp_conv_rate)
    ORDER BY d.daypart) AS cells
FROM (SELECT DISTINCT client_id, station FROM pairs) s
JOIN (SELECT DISTINCT client_id, daypart FROM pairs) d ON s.client_id = d.client_id
LEFT JOIN pairs p ON p.client_id = s.client_id AND p.station = s.station AND p.daypart = d.daypart
GROUP BY s.client_id, s.station
