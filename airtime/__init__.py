"""Multi-tenant TV advertising performance reports on Spark.

Raw spot logs, uploaded spreadsheets, stored report payloads and tenant
report layouts go in; typed spots, rollups at eight grains, efficiency
ratios, ranked and heat-scored breakdowns and per-tenant configured reports
come out.  Every job is a DataFrame plan over all tenants at once.
"""

__all__ = ["catalog", "session"]
