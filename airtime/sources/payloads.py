"""Stored report payloads: JSON envelopes ``{data: {kpis, byChannel, ...}}``
as returned by the analytics backend, turned into the long rollup table.

Each payload is one row; parsing and flattening are per-row projections
with no shuffle.  Missing or null measures read as 0; a payload that is
not valid JSON, or has no ``kpis`` object, gives no rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime import catalog
from airtime.functions import dates
from airtime.functions.layout_json import is_json_object

_MEASURE_FIELDS = ("spend double, impressions double, responses double, conversions double, "
                   "revenue double, spot_count double")
_DIMENSION_FIELDS = {
    "byChannel": "Station string", "byCreative": "Creative string",
    "byDaypart": "Daypart string", "byDayOfWeek": "day_name string, day_order string",
    "channelByDaypart": "Station string, Daypart string",
    "channelByCreative": "Station string, Creative string", "daily": "Date string",
}
KPI_FIELDS = ("total_spend double, total_impressions double, total_conversions double, "
              "total_revenue double, total_responses double, earliest_date string, "
              "latest_date string")
# The envelope is read with every array element (and the kpis object) kept
# as JSON text; each is then parsed on its own, so one malformed element
# reads as NULL fields without hiding the rest of its array.
RAW_SCHEMA = "struct<data: struct<kpis: string, {}>>".format(
    ", ".join(f"{key}: array<string>" for key in _DIMENSION_FIELDS))
ELEMENT_SCHEMAS = {key: f"struct<{dims}, {_MEASURE_FIELDS}>" for key, dims in _DIMENSION_FIELDS.items()}
ARRAY_KEYS = [key for key, _, _ in catalog.PAYLOAD_ARRAYS]
ELEMENT_MEASURES = [*catalog.MEASURES, "spot_count"]


def _json_kind_is(body: Column, path: str, opener: str) -> Column:
    return F.coalesce(F.trim(F.get_json_object(body, path)).startswith(opener), F.lit(False))


def _element_parser(schema: str):
    return lambda e: F.from_json(e, schema)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with validity flags and the parsed ``data`` struct."""
    body = F.col("body")
    valid = is_json_object(body)
    has_kpis = valid & _json_kind_is(body, "$.data.kpis", "{")
    raw = F.from_json(body, RAW_SCHEMA)["data"]
    parsed = F.struct(
        F.from_json(raw["kpis"], f"struct<{KPI_FIELDS}>").alias("kpis"),
        *[F.transform(raw[key], _element_parser(ELEMENT_SCHEMAS[key])).alias(key)
          for key in _DIMENSION_FIELDS])
    return payloads.select("payload_id", "client_id", "fetched_at", "body",
                           valid.alias("valid_json"), has_kpis.alias("has_kpis"),
                           F.when(has_kpis, parsed).alias("data"))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


_NULLS = {"station": "string", "creative": "string", "daypart": "string", "day_order": "int",
          "day_name": "string", "air_date": "date"}


def _row(grain: str, keys: dict[str, Column], measures: dict[str, Column], spot_count: Column,
         earliest: Column | None = None, latest: Column | None = None) -> Column:
    """One rollup row as a struct with the common field order."""
    fields = [F.lit(grain).alias("grain")]
    for name, kind in _NULLS.items():
        fields.append((keys[name] if name in keys else F.lit(None).cast(kind)).alias(name))
    fields += [measures[m].cast("double").alias(m) for m in catalog.MEASURES]
    fields.append(spot_count.cast("bigint").alias("spot_count"))
    fields.append((earliest if earliest is not None else F.lit(None).cast("date"))
                  .alias("earliest_date"))
    fields.append((latest if latest is not None else F.lit(None).cast("date"))
                  .alias("latest_date"))
    return F.struct(*fields)


def _element_row(e: Column, grain: str, dims: dict[str, str]) -> Column:
    keys = {}
    for field, column in dims.items():
        if column == "air_date":
            keys[column] = dates.air_date(e[field])
        elif column == "day_order":
            keys[column] = e[field].try_cast("int")
        else:
            keys[column] = e[field]
    return _row(grain, keys, {m: _zero(e[m]) for m in catalog.MEASURES}, _zero(e["spot_count"]))


def _element_builder(grain: str, dims: dict[str, str]):
    return lambda e: _element_row(e, grain, dims)


def _adder(measure: str):
    return lambda acc, x: acc + x[measure]


def _dated_daily(data: Column) -> Column:
    """The daily elements whose Date parses, as (d, measures...) structs."""
    return F.filter(F.transform(F.coalesce(data["daily"], F.array()), lambda e: F.struct(
        dates.air_date(e["Date"]).alias("d"),
        *[_zero(e[m]).alias(m) for m in ELEMENT_MEASURES])), lambda x: x["d"].isNotNull())


def _weekday_rows(daily: Column) -> Column:
    """Weekday rows rebuilt inside a payload from its dated daily elements:
    per weekday present, the summed measures and summed daily spot counts."""
    by_day = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda k: F.struct(
        k.alias("k"), F.filter(daily, lambda x: dates.day_order(x["d"]) == k).alias("sel")))
    present = F.filter(by_day, lambda g: F.size(g["sel"]) > 0)

    def row(g: Column) -> Column:
        sums = {m: F.aggregate(g["sel"], F.lit(0.0), _adder(m)) for m in ELEMENT_MEASURES}
        return _row("weekday", {"day_order": g["k"].cast("int"),
                                "day_name": dates.day_name(F.get(g["sel"], 0)["d"])},
                    sums, sums["spot_count"])

    return F.transform(present, row)


def payload_rows(parsed: DataFrame) -> DataFrame:
    """All rollup rows of every loadable parsed payload, built per payload
    with array functions and exploded once."""
    data = F.col("data")
    kpis = data["kpis"]
    total = _row("total", {}, {m: _zero(kpis[f"total_{m}"]) for m in catalog.MEASURES},
                 F.lit(None), dates.air_date(kpis["earliest_date"]),
                 dates.air_date(kpis["latest_date"]))
    arrays = [F.array(total)]
    for key, grain, dims in catalog.PAYLOAD_ARRAYS:
        arrays.append(F.transform(F.coalesce(data[key], F.array()), _element_builder(grain, dims)))
    rebuild = ~_json_kind_is(F.col("body"), "$.data.byDayOfWeek", "[")
    arrays.append(F.when(rebuild, _weekday_rows(F.col("daily_dated"))).otherwise(F.array()))
    loadable = parsed.where(F.col("has_kpis")).withColumn("daily_dated", _dated_daily(data))
    rows = loadable.select("payload_id", "client_id", F.inline(F.concat(*arrays)))
    return rows.select("payload_id", *catalog.ROLLUP_COLUMNS)


def weekday_from_daily(parsed: DataFrame) -> DataFrame:
    """Weekday totals of each loadable payload rebuilt from its daily series;
    the spot count is the sum of the daily counts, not a count of days."""
    loadable = parsed.where(F.col("has_kpis")).withColumn("daily_dated",
                                                         _dated_daily(F.col("data")))
    rows = loadable.select("payload_id", "client_id",
                           F.inline(_weekday_rows(F.col("daily_dated"))))
    return rows.select("payload_id", "client_id", "day_order", "day_name",
                       *catalog.MEASURES, "spot_count")


def load_report_payloads(payloads: DataFrame) -> DataFrame:
    """The long rollup table of every loadable payload, keyed by payload_id."""
    return payload_rows(parse_payloads(payloads))


def payload_audit(payloads: DataFrame) -> DataFrame:
    """Per payload: valid JSON, kpis present, missing arrays, whether the
    weekday rows are rebuilt from the daily series, and how many elements
    lack a measure."""
    parsed = parse_payloads(payloads)
    body = F.col("body")
    present = {key: _json_kind_is(body, f"$.data.{key}", "[") for key in ARRAY_KEYS}
    missing = F.array_compact(F.array(*[F.when(~present[k], F.lit(k)) for k in ARRAY_KEYS]))

    def incomplete(key: str) -> Column:
        elements = F.coalesce(F.col("data")[key], F.array())
        return F.size(F.filter(elements, lambda e: F.exists(
            F.array(*[e[m] for m in ELEMENT_MEASURES]), lambda v: v.isNull())))

    total_incomplete = sum((incomplete(k) for k in ARRAY_KEYS[1:]), incomplete(ARRAY_KEYS[0]))
    has_kpis = F.col("has_kpis")
    return parsed.select(
        "payload_id", "client_id", "valid_json", "has_kpis",
        F.when(has_kpis, missing).alias("missing_arrays"),
        (has_kpis & ~present["byDayOfWeek"]).alias("weekday_from_daily"),
        F.when(has_kpis, total_incomplete).cast("int").alias("incomplete_elements"))
