-- Tenant headline figures with multiplier 1.
SELECT *, total_revenue / greatest(total_spend, 1.0) AS roas,
  total_spend / greatest(total_conversions, 1.0) AS avg_cpp,
  total_spend / greatest(total_responses, 1.0) AS cpr
FROM ({{kpi_totals}})
