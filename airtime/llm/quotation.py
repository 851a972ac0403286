"""Reply-ordered conversations from messages that quote each other.

A line that starts with ``>`` quotes another message, and each further ``>``
is one level deeper.  Quoted passages are joined by a hash of their normalised
text to the latest earlier message of the conversation that wrote them itself.
Passages are single lines, paragraphs, and all lines in a row of one level; a
line break counts as a space, so quotes may be wrapped anew.  The message that
a reply quotes at the lowest level is the one it answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.session import materialize

QUOTE = r"^(?:\s*>)+"
#: Turns of a conversation that are searched together for a passage.
SPAN_TURNS = 256


def lines(text: Column) -> Column:
    """The lines of a text, each with its quote level, its text without the
    quote marks, and that text in lower case with single spaces."""
    def line(raw: Column) -> Column:
        marks, content = F.regexp_extract(raw, QUOTE, 0), F.regexp_replace(raw, QUOTE, "")
        normal = F.lower(F.btrim(F.regexp_replace(content, r"\s+", " ")))
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), content.alias("content"),
                        normal.alias("normal"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), line)


def passages(parsed: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``level``, ``size`` and ``passage`` (a hash) of
    the passages in the ``lines`` of every message."""
    blank = lambda line: F.coalesce(line["normal"] == "", F.lit(True))
    new_level = lambda line, before: ~line["level"].eqNullSafe(before["level"])

    def starts(rows: str, new) -> Column:
        """Where passages start, and the end of the last one."""
        return F.filter(F.sequence(F.lit(0), F.size(rows)), lambda at: new(F.get(rows, at), F.get(rows, at - 1)))

    def joined(rows: str, bounds: str) -> Column:
        """The passages of several lines, each as one line."""
        parts = F.transform(bounds, lambda start, number: F.slice(
            rows, start + 1, F.coalesce(F.get(bounds, number + 1), start) - start))
        return F.transform(F.filter(parts, lambda part: F.size(part) > 1), lambda part: F.struct(
            part[0]["level"].alias("level"), F.array_join(F.transform(part, lambda line: line["normal"]), " ").alias("normal")))

    single = F.transform("written", lambda line: F.struct(line["level"].alias("level"), line["normal"].alias("normal")))
    return (parsed.select("conv_id", "turn", "lines", F.filter("lines", lambda line: ~blank(line)).alias("written"))
            .withColumn("paragraphs", starts("lines", lambda line, before: new_level(line, before) | blank(line) | blank(before)))
            .withColumn("runs", starts("written", new_level))
            .select("conv_id", "turn", F.explode(F.concat(
                single, joined("lines", "paragraphs"), joined("written", "runs"))).alias("part"))
            .select("conv_id", "turn", "part.level", F.length("part.normal").alias("size"),
                    F.sha2("part.normal", 256).alias("passage")))


def latest_writers(found: DataFrame) -> DataFrame:
    """The quoted rows of ``found`` with ``origin``, the latest earlier turn
    that wrote the passage.  It is searched in the reply's span of turns and
    then in those before, so a common passage spreads over many tasks."""
    keys = ["conv_id", "passage", "span"]
    rows = found.withColumn("span", F.floor(F.col("turn") / SPAN_TURNS)).withColumn(
        "wrote", F.when(F.col("level") == 0, F.col("turn")))
    before = Window.partitionBy("conv_id", "passage").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*keys).agg(F.max("wrote").alias("last"), F.max("level").alias("deepest")).withColumn(
        "earlier", F.max("last").over(before)).filter("deepest > 0").select(*keys, "earlier")
    near = Window.partitionBy(*keys).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("near", F.max("wrote").over(near)).filter("level > 0").join(spans, keys)
            .withColumn("origin", F.coalesce("near", "earlier")).filter("origin is not null"))


def answered_messages(found: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``parent`` (the turn it answers) of every
    message with a quote that an earlier message wrote."""
    distinct = materialize(found.filter("conv_id is not null and turn is not null").groupBy(
        "conv_id", "turn", "level", "passage").agg(F.max("size").alias("size")))
    found = latest_writers(distinct).groupBy("conv_id", "turn", "level", "origin").agg(F.sum("size").alias("size"))
    best = F.max(F.struct(-F.col("level"), "size", "origin"))["origin"]
    return found.groupBy("conv_id", "turn").agg(best.alias("parent"))


def threads(replies: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``parent``, ``thread`` (the turn that its chain
    of replies starts from) and ``depth`` (replies on the way).  Each round
    doubles the steps that a message looks back, and is stored."""
    up = materialize(replies.select("conv_id", "turn", "parent", F.col("parent").alias("thread"),
                                    F.lit(1).alias("depth")))
    while True:
        above = up.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"),
                          F.col("depth").alias("more"))
        joined = materialize(up.join(above, ["conv_id", "thread"], "left"))
        up = joined.select("conv_id", "turn", "parent", F.coalesce("next", "thread").alias("thread"),
                           (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if joined.filter("next is not null").isEmpty():
            return up


def reply_ordered(messages: DataFrame) -> DataFrame:
    """One row per row of ``messages`` (``conv_id``, ``turn``, ``role``,
    ``text``): ``conv_id``, ``thread``, ``depth``, ``turn``, ``parent``,
    ``role``, ``text`` without quotes, and ``chat``, the text under its role.

    Rows are sorted by conversation, thread and turn, so every message comes
    after the one it answers.  A message that answers none starts a thread
    (null ``parent``); so do rows without a conversation or turn.  Rows that
    repeat both are treated as one message with all their quotes, and each is
    returned.  A null text counts as empty.  Other columns are not read."""
    parsed = messages.select("conv_id", "turn", "role", lines(F.col("text")).alias("lines"))
    own = F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["content"])
    text = F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))
    return (parsed.select("conv_id", "turn", "role", text.alias("text"))
            .join(threads(answered_messages(passages(parsed))), ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "turn", "parent", "role", "text",
                    F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), "text").alias("chat"))
            .orderBy("conv_id", "thread", "turn"))
