"""Mixing of sources to target weights by a low-discrepancy schedule.

The documents of a source stand in a shuffled order and are cut into blocks
of equal length.  Each source has slots on a line: one for every block in
each whole round over its documents that fits its target, then some for the
rest, the last of which takes only the words still missing.  So a source
meets its target however long a block is.  The slots are visited in the order
of the van der Corput sequence, which keeps every prefix of the schedule close
to the targets.  The source's first slot takes its first block, and so on,
starting again when all blocks are used.

Running sums are taken in two steps, over parts and then within them, so a
source that holds most documents spreads over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.session import materialize

#: Blocks are so long that 2 to this power of them hold the corpus.
SLOT_BITS = 20
#: Parts that a source's documents, and the schedule, are summed in.
PARTS = 1024
#: Times a document may be used.
MOST_USES = 3


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    spaced = F.translate(text, "\t\n\x0b\f\r", "     ")
    gaps = F.length(F.regexp_replace(spaced, "[^ ]+", "x")) - F.length(F.regexp_replace(spaced, "[^ ]+", ""))
    return F.coalesce(gaps, F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the rows ``source``,
    ``source_size``, one per source.

    Sources in code point order, null last, weigh 1, 2, 3, repeating.  Each
    gets the same multiple of its weight, or 3 times its size if that is
    less: going through sources by the multiple they stop at, the first whose
    stop is at least what remains per weight, and all after it, share the rest."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    most = F.col("source_size") * MOST_USES
    by_stop = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = by_stop.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(before), F.lit(0))
    share = rest / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = weighed.withColumn("share", share).withColumn("rank", F.row_number().over(by_stop))
    level = F.min(F.when(F.col("share") * F.col("weight") <= most, F.struct("rank", "share"))).over(whole)["share"]
    return levels.select("source", "source_size", F.least(level * F.col("weight"), most.cast("double")).alias("target"))


def source_slots(targets: DataFrame, slot_size: int) -> DataFrame:
    """``targets`` with the ``blocks`` of each source, the slots of its whole
    rounds (``round_slots``), the words it takes after them (``rest``), all
    its ``slots``, and ``first_cell``, the slots of the sources before it.
    Targets are rounded up to whole words."""
    words, size = F.ceil("target"), F.greatest("source_size", F.lit(1))
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return (targets.withColumn("blocks", F.ceil(F.col("source_size") / slot_size))
            .withColumn("round_slots", F.floor(words / size) * F.col("blocks")).withColumn("rest", words % size)
            .withColumn("slots", F.col("round_slots") + F.ceil(F.col("rest") / slot_size))
            .withColumn("first_cell", F.coalesce(F.sum("slots").over(before), F.lit(0))))


def running_start(rows: DataFrame, keys: list[str], part: str, order: list[str], size: str) -> DataFrame:
    """Adds ``start``: the sum of ``size`` over earlier rows of the same keys,
    in the order of ``part`` and then of ``order``."""
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, part).agg(F.sum(size).alias("part_size"))
    totals = totals.select(part, *[F.col(key).alias(f"part_{key}") for key in keys], F.coalesce(F.sum(
        "part_size").over(earlier(Window.partitionBy(*keys).orderBy(part))), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum(size).over(earlier(Window.partitionBy(*keys, part).orderBy(*order))), F.lit(0))
    same = [F.col(key).eqNullSafe(F.col(f"part_{key}")) for key in keys]
    placed = rows.withColumn("start", within).withColumnRenamed(part, "own_part").join(
        totals, [F.col("own_part") == F.col(part), *same])
    return placed.withColumn("start", F.col("start") + F.col("part_start")).drop(
        "own_part", part, "part_start", *[f"part_{key}" for key in keys])


def slot_schedule(sources: DataFrame, cells: int) -> DataFrame:
    """The schedule: ``slot`` (its turn), ``source`` and ``turn`` (its rank
    among the slots of that source).  ``cells`` is a power of two that has
    room for the slots of all ``sources``; the cells left over are skipped."""
    bits = cells.bit_length() - 1
    turns = sources.sparkSession.range(cells).select(F.col("id").alias("slot"))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("bigint") if bits else F.lit(0)
    owned = sources.filter("slots > 0").select(
        "source", F.explode(F.sequence("first_cell", F.col("first_cell") + F.col("slots") - 1)).alias("cell"))
    visited = turns.withColumn("cell", mirrored).join(owned, "cell").select(
        "source", "slot", (F.col("slot") * PARTS / cells).cast("int").alias("part"), F.lit(1).alias("one"))
    return running_start(visited, ["source"], "part", ["slot"], "one").select(
        "slot", "source", F.col("start").alias("turn"))


def mix_sources(docs: DataFrame, seed: int = 42, key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (of the source), ``taken`` (words the mix takes, repeats counted) and
    ``places``: the turns of the schedule in which the mix comes to the
    document, one for each use of its first word.  In the order of their
    places, the documents of every prefix of the mix are close to the targets.

    A null text has no words.  Rows that repeat an id are separate documents;
    those equal in id and text are interchangeable.  The result depends on
    the rows and the seed alone.  Other columns are not read, except ``key``:
    a bigint that names the rows in the result in place of ``doc_id``."""
    sized = materialize(docs.select(
        F.col(key).cast("bigint").alias("doc_id"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")))
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slot_size = max(1, -(-total >> SLOT_BITS))

    sources = materialize(source_slots(targets, slot_size))
    slots = sources.agg(F.sum("slots")).first()[0] or 0
    known = sources.withColumnRenamed("source", "of_source")
    # The last slot of a source can end inside its block.
    cut = (F.col("turn") >= F.col("round_slots")) & (F.col("rest") < (F.col("used_block") + 1) * slot_size)
    uses = (slot_schedule(sources, 1 << max(slots - 1, 0).bit_length())
            .join(known, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("used_block", F.col("turn") % F.col("blocks"))
            .groupBy("of_source", "used_block").agg(
                F.count_if(~cut).alias("uses"), F.max(F.when(cut, F.col("rest"))).alias("cut_at"),
                F.transform(F.sort_array(F.collect_list(F.struct("turn", "slot"))), lambda use: use["slot"]).alias("slots_used")))

    placed = materialize(running_start(sized.withColumn("part", F.pmod("place", F.lit(PARTS))), ["source"], "part",
                                       ["place", "doc_id", "size"], "size"))
    first, last = F.floor(F.col("start") / slot_size), F.floor((F.col("start") + F.col("size") - 1) / slot_size)
    pieces = placed.filter("size > 0").select("doc_id", "place", "source", "start", "size",
                                              F.explode(F.sequence(first, last)).alias("block"))
    begin, end = F.greatest("start", F.col("block") * slot_size), F.col("start") + F.col("size")
    whole = F.least(end, (F.col("block") + 1) * slot_size) - begin
    part = F.greatest(F.least(end, F.col("cut_at")) - begin, F.lit(0))
    begins = F.floor(F.col("start") / slot_size) == F.col("block")
    copies = F.col("uses") + (F.col("start") < F.col("cut_at")).cast("int")
    taken = (pieces.join(uses, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("used_block")),
                         "left")
             .withColumn("uses", F.coalesce("uses", F.lit(0))).withColumn("cut_at", F.coalesce("cut_at", F.lit(0)))
             .groupBy("doc_id", "source", "start", "size").agg(
                 F.sum(whole * F.col("uses") + part).alias("taken"),
                 F.max(F.when(begins & (copies > 0), F.slice("slots_used", 1, copies.cast("int")))).alias("places")))
    empty = placed.filter("size = 0").select("doc_id", "source", "start", "size", F.lit(0).cast("bigint").alias("taken"),
                                             F.lit(None).cast("array<bigint>").alias("places"))
    return taken.union(empty).join(known, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.col("doc_id").alias(key), "source", "size", "source_size", "target", "taken",
        F.coalesce("places", F.array().cast("array<bigint>")).alias("places"))
