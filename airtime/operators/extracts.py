"""Complete extracts: every tenant's spots in one fixed order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime import catalog
from airtime.session import materialize

TIES = ["station", "creative", "daypart", *catalog.MEASURES]
EXTRACT_COLUMNS = ["client_id", "row_no", "spot_id", "air_date", "station", "creative", "daypart", *catalog.MEASURES,
                   "ingested_at"]


def numbered_by_tenant(spots: DataFrame) -> DataFrame:
    """``spots`` with ``row_no``, which counts each tenant's rows from 1 by air
    date (undated last), spot id, arrival and then all other columns.

    Rows are dealt to tasks by ranges of that order, so a tenant spreads over as
    many tasks as its rows need, and none sorts a whole tenant.  A row's number
    is its place within its range plus the tenant's rows in earlier ranges.
    The sorted rows are stored once, which fixes both."""
    order = [F.col("client_id").asc_nulls_first(), F.col("air_date").asc_nulls_last(), F.col("spot_id").asc(),
             F.col("ingested_at").asc(), *[F.col(name).asc_nulls_first() for name in TIES]]
    ranged = spots.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of this id are the number of the range, the lower ones the place in it.
    stored = materialize(ranged.withColumn("place", F.monotonically_increasing_id())
                         .withColumn("range", F.shiftright("place", 33)))
    parts = stored.groupBy("client_id", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("client_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("client_id", "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) + 1 - F.col("first"))
                          .alias("shift"))
    return stored.join(starts, ["client_id", "range"]).withColumn("row_no", F.col("place") + F.col("shift")).select(
        *EXTRACT_COLUMNS)


def row_documents(numbered: DataFrame, characters: int = 100_000, block_rows: int = 2000) -> DataFrame:
    """Each tenant's numbered spots as one JSON array, cut into parts of at
    most ``characters`` characters: ``client_id``, ``part_no`` from 1, ``text``.

    Tasks write blocks of rows, and only the blocks' lengths are added up per
    tenant, so neither memory nor sorting grows with a tenant's rows."""
    fields = {"Date": F.date_format("air_date", "yyyy-MM-dd"), "Station": F.col("station"), "Creative": F.col("creative"),
              "Daypart": F.col("daypart"), "Cost": F.col("spend"), "Impressions": F.col("impressions"),
              "Responses": F.col("responses"), "sale": F.col("conversions"), "Action_Revenue": F.col("revenue")}
    row = F.to_json(F.struct(*[value.alias(name) for name, value in fields.items()]), {"ignoreNullFields": "false"})
    block = F.floor((F.col("row_no") - 1) / block_rows)
    rows = F.transform(F.sort_array(F.collect_list(F.struct("row_no", row.alias("row")))), lambda x: x["row"])
    begin = F.when(F.col("block") == 0, "[").otherwise(",")
    blocks = materialize(numbered.groupBy("client_id", block.alias("block")).agg(rows.alias("rows")).select(
        "client_id", "block", F.concat(begin, F.array_join("rows", ",")).alias("text")))
    order = Window.partitionBy("client_id").orderBy("block")
    sizes = blocks.select("client_id", "block", F.length("text").alias("size")).select(
        "client_id", "block", F.lead("block").over(order).isNull().alias("last"), "size")
    parts = F.ceil((F.col("size") + F.col("last").cast("int")) / characters)
    placed = sizes.withColumn("parts", parts).select("client_id", "block", "last", "parts", F.coalesce(F.sum("parts").over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    whole = F.concat("text", F.when(F.col("last"), "]").otherwise(""))
    return blocks.join(placed, ["client_id", "block"]).select(
        "client_id", "before", whole.alias("text"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select(
        "client_id", (F.col("before") + F.col("part") + 1).cast("int").alias("part_no"),
        F.substr("text", (F.col("part") * characters + 1).cast("int"), F.lit(characters)).alias("text"))
