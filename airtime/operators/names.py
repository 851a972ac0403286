"""Names that reports split over several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ["station", "creative", "daypart"]


def one_name(spellings: pd.Series) -> pd.Series:
    """What the spellings of one name share: lower case, composed accents, and
    single blanks inside only."""
    return spellings.map(lambda text: " ".join(unicodedata.normalize("NFC", text.lower()).split()))


def name_corrections(spots: DataFrame) -> DataFrame:
    """Per tenant and dimension, every spelling of each name that has several,
    with its spots and spend and the spelling to use: the one with most spots,
    then the first by code point.

    Spots are summed per spelling first, so Python, which composes accents,
    sees each distinct spelling once."""
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("spelling"))
                                 for name in DIMENSIONS])).alias("value")
    spellings = (spots.select("client_id", "spend", values).where("value.spelling is not null")
                 .groupBy("client_id", "value.dimension", "value.spelling")
                 .agg(F.count("*").alias("spots"), F.sum("spend").cast("double").alias("spend")))
    name = F.pandas_udf(one_name, "string")
    group = Window.partitionBy("client_id", "dimension", "name")
    best = F.first("spelling").over(group.orderBy(F.desc("spots"), "spelling"))
    return (spellings.withColumn("name", name("spelling")).withColumns({"use_spelling": best, "n": F.count("*").over(group)})
            .where("n > 1").select("client_id", "dimension", "spelling", "use_spelling", "spots", "spend"))
