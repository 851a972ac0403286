"""Text quality from the document and from the site it stands on.

A logistic regression on simple features of the text gives each document's
own evidence.  Sites add a prior: the share of good documents on a path is
shrunk towards that of its host, and that of the host towards the share in
all documents (hierarchical empirical Bayes).  Sites with few documents stay
close to the level above; how close is estimated from how much sites differ.
A document never counts in its own prior."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import utf8
from airtime.session import materialize

#: Classes of bytes whose shares are features; all others are class 0.
BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:?'\"-()",
                b"!", b"|", b"#$%&*@^~_=+<>/\\{}[]")
CLASS_OF = np.zeros(256, "u1")
for number, members in enumerate(BYTE_CLASSES, 1):
    CLASS_OF[list(members)] = number


def features(text: bytes) -> np.ndarray:
    """Square roots of shares, which tell small shares from none: byte
    classes, words equal to the one before, and words that occur again."""
    words = text.split()
    shares = np.bincount(CLASS_OF[np.frombuffer(text, "u1")], minlength=len(BYTE_CLASSES) + 1) / max(len(text), 1)
    repeats = sum(map(eq, words, words[1:])) / max(len(words), 1)
    return np.sqrt([*shares, repeats, 1 - len(set(words)) / max(len(words), 1), 1 / (1 + len(words))])


def text_features(docs: DataFrame, host: str, path: str) -> DataFrame:
    """``doc_id``, ``host``, ``path`` and ``features`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(text) for text in utf8(batch.column(3))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], rows], ["doc_id", "host", "path", "features"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col(host).cast("string").alias("host"),
                       F.col(path).cast("string").alias("path"), "text").mapInArrow(
        run, "doc_id bigint, host string, path string, features array<double>")


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def prior_weight(groups: DataFrame, centre: Column) -> float:
    """How many documents the prior of a group counts for, by the method of
    moments: the less the groups' shares spread around ``centre`` beyond
    chance, the more."""
    spread = groups.filter("n > 0").agg(
        (F.sum(F.col("n") * (F.col("good") / F.col("n") - centre) ** 2) / F.sum("n")).alias("total"),
        (F.sum(centre * (1 - centre)) / F.sum("n")).alias("chance"),
        (F.sum(F.col("n") * centre * (1 - centre)) / F.sum("n")).alias("variance")).first()
    if spread.total is None:
        return 1.0
    between = max(spread.total - spread.chance, 1e-6)
    return min(max(spread.variance / between - 1, 1.0), 1e6)


def site_quality(docs: DataFrame, labels: DataFrame, host: str, path: str, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``evidence`` (good by its text alone), ``host_share``,
    ``path_share`` (expected share of good documents at its site),
    ``quality`` (both combined) and ``kept`` (``quality`` reaches the
    ``threshold``) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for some
    documents; all of them train the classifier.  Without labels of both
    kinds every document is kept.  A null text counts as empty, and null
    hosts or paths form a site of their own."""
    rows = materialize(text_features(docs, host, path))
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    train = materialize(rows.join(known, "doc_id").select("label", array_to_vector("features").alias("vector")))
    base = train.agg(F.avg("label")).first()[0]
    if base in (None, 0.0, 1.0):
        one = F.lit(1.0)
        return rows.select("doc_id", one.alias("evidence"), one.alias("host_share"), one.alias("path_share"),
                           one.alias("quality"), F.lit(True).alias("kept"))
    model = LogisticRegression(featuresCol="vector", labelCol="label", regParam=1e-5, maxIter=50).fit(train)
    scored = model.transform(rows.withColumn("vector", array_to_vector("features")))
    own = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = materialize(scored.select("doc_id", F.coalesce("host", F.lit("")).alias("host"),
                                       F.coalesce("path", F.lit("")).alias("path"), own.alias("evidence")))

    sites = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")))
    hosts = sites.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = F.lit(hosts.agg(F.sum("good") / F.sum("n")).first()[0])
    host_weight = prior_weight(hosts, overall)
    shrunk = lambda weight, centre, good, n: (weight * centre + good) / (weight + n)
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    sites = materialize(sites.join(hosts, "host"))
    path_weight = prior_weight(sites, shrunk(host_weight, overall, F.col("host_good"), F.col("host_n")))

    host_share = shrunk(host_weight, overall, F.col("host_good") - F.col("evidence"), F.col("host_n") - 1)
    path_share = shrunk(path_weight, F.col("host_share"), F.col("good") - F.col("evidence"), F.col("n") - 1)
    odds = logit(F.col("evidence")) - logit(F.lit(base)) + logit(F.col("path_share"))
    return (scored.join(sites, ["host", "path"]).withColumn("host_share", host_share)
            .withColumn("path_share", path_share).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "evidence", "host_share", "path_share", "quality",
                    (F.col("quality") >= threshold).alias("kept")))
