-- KPI key, label and value per tenant (zeros for tenants without spots).
SELECT client_id, kpi, label, value FROM (
  SELECT e.client_id,
    coalesce(k.total_spend, 0.0) AS "totalSpend", coalesce(k.total_revenue, 0.0) AS "totalRevenue",
    coalesce(k.total_conversions, 0.0) AS "conversions", coalesce(k.roas, 0.0) AS "roas",
    coalesce(k.avg_cpp, 0.0) AS "avgCpp", coalesce(k.total_impressions, 0.0) AS "impressions",
    coalesce(k.total_responses, 0.0) AS "responses", coalesce(k.cpr, 0.0) AS "cpr"
  FROM (SELECT DISTINCT client_id FROM ({{module_entries}})) e {{kpi_join}} JOIN ({{kpi_ratios}}) k USING (client_id))
UNPIVOT (value FOR kpi IN ("totalSpend", "totalRevenue", "conversions", "roas", "avgCpp",
                           "impressions", "responses", "cpr"))
JOIN (SELECT unnest({{kpi_keys}}) AS kpi, unnest({{kpi_labels}}) AS label) USING (kpi)
