"""Packing each tenant's rollups into one nested report document, the
payload a dashboard reads.

One ``groupBy(client_id)`` with conditional ``collect_list`` per grain: one
shuffle for all eight grains.  A document holds a tenant's rollup rows
(bounded by its distinct stations, creatives, dayparts and days), never
its spots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime import catalog

_DIMENSION_SOURCE = {"Station": "station", "Creative": "creative", "Daypart": "daypart",
                     "day_name": "day_name", "day_order": "day_order"}
_ELEMENT_MEASURES = ["spend", "impressions", "conversions", "revenue", "responses"]


def _element(dims: dict[str, str]):
    fields = []
    for name in dims:
        if name == "Date":
            fields.append(F.date_format("air_date", "yyyy-MM-dd").alias("Date"))
        else:
            fields.append(F.col(_DIMENSION_SOURCE[name]).alias(name))
    fields += [F.col(m).alias(m) for m in _ELEMENT_MEASURES]
    fields.append(F.col("spot_count").alias("spot_count"))
    return F.struct(*fields)


def report_documents(rollups: DataFrame) -> DataFrame:
    """One JSON document per tenant: ``{client_id, data: {kpis, byChannel,
    byCreative, byDaypart, byDayOfWeek, channelByDaypart, channelByCreative,
    daily}}``; weekdays ordered by day_order and days by date."""
    kpis = F.struct(*[F.col(m).alias(f"total_{m}") for m in _ELEMENT_MEASURES],
                    F.date_format("earliest_date", "yyyy-MM-dd").alias("earliest_date"),
                    F.date_format("latest_date", "yyyy-MM-dd").alias("latest_date"))
    aggs = [F.first(F.when(F.col("grain") == "total", kpis), ignorenulls=True).alias("kpis")]
    for key, grain, dims in catalog.PAYLOAD_ARRAYS:
        element = _element(dims)
        if grain == "weekday":
            element = F.struct(F.col("day_order").alias("_order"), element.alias("e"))
        elif grain == "daily":
            element = F.struct(F.col("air_date").alias("_order"), element.alias("e"))
        collected = F.collect_list(F.when(F.col("grain") == grain, element))
        if grain in ("weekday", "daily"):
            collected = F.transform(F.sort_array(collected), lambda x: x["e"])
        aggs.append(collected.alias(key))
    per_tenant = rollups.groupBy("client_id").agg(*aggs)
    data = F.struct("kpis", *[key for key, _, _ in catalog.PAYLOAD_ARRAYS])
    document = F.to_json(F.struct(F.col("client_id"), data.alias("data")),
                         {"ignoreNullFields": "false"})
    return per_tenant.select("client_id", document.alias("document"))
