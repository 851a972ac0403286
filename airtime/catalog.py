"""Fixed lists of the report domain: measures, grains, metric and KPI
catalogs, module defaults and labels.  The values must stay exactly as
written because layouts saved by users refer to them by these keys."""

from __future__ import annotations

# The five summed measures of a spot, in their canonical order.
MEASURES = ["spend", "impressions", "responses", "conversions", "revenue"]

# Raw spot_logs text columns feeding each measure.
RAW_MEASURE_COLUMNS = {
    "spend": "cost",
    "impressions": "impressions",
    "responses": "responses",
    "conversions": "sale",
    "revenue": "action_revenue",
}

# The five efficiency ratios of a breakdown row.
RATIOS = ["cpm", "cpc", "cpr", "roas", "resp_conv_rate"]

# Grain label -> key columns of the long rollup table.
GRAIN_KEYS = {
    "total": [],
    "channel": ["station"],
    "creative": ["creative"],
    "daypart": ["daypart"],
    "weekday": ["day_order", "day_name"],
    "channel_daypart": ["station", "daypart"],
    "channel_creative": ["station", "creative"],
    "daily": ["air_date"],
}

# The six breakdown grains (those with ratios and heat maps).
BREAKDOWN_GRAINS = ["channel", "creative", "daypart", "weekday",
                    "channel_daypart", "channel_creative"]

# Key columns that identify a row of the long breakdown table.
BREAKDOWN_KEY_COLUMNS = ["station", "creative", "daypart", "day_order"]

# Dimension columns whose NULL, empty or exactly 'Unknown' values are left
# out of a breakdown.
UNKNOWN_VALUES = ["", "Unknown"]

# Metric catalog keys, in catalog order, and the rollup column behind each.
METRIC_CATALOG = ["spend", "impressions", "responses", "conversions", "revenue",
                  "cpr", "cpc", "roas", "cpm", "spotCount", "respConvRate"]
METRIC_COLUMNS = {
    "spend": "spend", "impressions": "impressions", "responses": "responses",
    "conversions": "conversions", "revenue": "revenue", "cpr": "cpr",
    "cpc": "cpc", "roas": "roas", "cpm": "cpm", "spotCount": "spot_count",
    "respConvRate": "resp_conv_rate",
}
# Metrics a heat map shows when its module names none.
DEFAULT_METRICS = ["spend", "responses", "cpr", "conversions", "cpc", "revenue", "impressions"]
# Metrics that carry a heat score.
HEAT_METRICS = ["conversions", "revenue", "cpc"]

# KPI catalog: key, card label, kpi_ratios column.
KPI_CATALOG = [
    ("totalSpend", "Total Spend", "total_spend"),
    ("totalRevenue", "Total Revenue", "total_revenue"),
    ("conversions", "Conversions", "total_conversions"),
    ("roas", "ROAS", "roas"),
    ("avgCpp", "Avg CPP", "avg_cpp"),
    ("impressions", "Impressions", "total_impressions"),
    ("responses", "Responses", "total_responses"),
    ("cpr", "Cost Per Response", "cpr"),
]
DEFAULT_KPIS = ["totalSpend", "totalRevenue", "conversions", "roas", "avgCpp"]

# Measures the daily chart can plot, and its default selection.
DAILY_METRIC_CATALOG = ["spend", "impressions", "conversions", "revenue", "responses"]
DEFAULT_DAILY_METRICS = ["spend", "impressions"]

# Report modules, in default order, with the grain each one reads.
DEFAULT_MODULES = ["kpis", "notes", "image", "dailyChart", "channelHeatmap",
                   "creativeHeatmap", "daypartHeatmap", "dayOfWeekHeatmap",
                   "channelByDaypart", "channelByCreative"]
MODULE_GRAINS = {
    "kpis": "total", "notes": None, "image": None, "dailyChart": "daily",
    "channelHeatmap": "channel", "creativeHeatmap": "creative",
    "daypartHeatmap": "daypart", "dayOfWeekHeatmap": "weekday",
    "channelByDaypart": "channel_daypart", "channelByCreative": "channel_creative",
}

# Layout served to a tenant without a usable saved one: eight data modules.
SERVER_DEFAULT_MODULES = [
    ("kpis", "KPI Cards"),
    ("dailyChart", "Daily Spend & Impressions"),
    ("channelHeatmap", "Channel Heatmap"),
    ("creativeHeatmap", "Creative Heatmap"),
    ("daypartHeatmap", "Daypart Heatmap"),
    ("dayOfWeekHeatmap", "Day of Week"),
    ("channelByDaypart", "Channel by Daypart"),
    ("channelByCreative", "Channel by Creative"),
]

# Creatives a creative heat map shows per tenant.
TOP_CREATIVES = 40

# Payload array keys, their grain, and the dimension fields they carry.
PAYLOAD_ARRAYS = [
    ("byChannel", "channel", {"Station": "station"}),
    ("byCreative", "creative", {"Creative": "creative"}),
    ("byDaypart", "daypart", {"Daypart": "daypart"}),
    ("byDayOfWeek", "weekday", {"day_name": "day_name", "day_order": "day_order"}),
    ("channelByDaypart", "channel_daypart", {"Station": "station", "Daypart": "daypart"}),
    ("channelByCreative", "channel_creative", {"Station": "station", "Creative": "creative"}),
    ("daily", "daily", {"Date": "air_date"}),
]

# Columns of the long rollup table.
ROLLUP_COLUMNS = ["client_id", "grain", "station", "creative", "daypart", "day_order",
                  "day_name", "air_date", "spend", "impressions", "responses",
                  "conversions", "revenue", "spot_count", "earliest_date", "latest_date"]
