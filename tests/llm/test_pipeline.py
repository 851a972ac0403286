from pyspark.sql import functions as F

import corpus_pipeline
from airtime.llm import site_quality

# Rows made up for the test: delivered twice, one id with two texts, no id.
ROWS = [(1, "these words were delivered twice"), (1, "these words were delivered twice"), (2, "an old text of two"),
        (2, "the new text is longer"), (9, "The NEW text is longer"), (None, "nobody gave me any id"),
        (None, "nobody gave me any id"), (None, "bad"), (3, "nobody gave this one a copy")]


def test_each_row_has_its_own_decision(spark, scratch, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").withColumns(
        {"source": F.lit("s"), "lang": F.lit("en")}).repartition(3)
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int").write.parquet(scratch + "/labels.parquet")
    seen = []

    def long_texts(rows, labels, *_):
        seen.append(labels.count())
        return rows.select("doc_id", (F.length("text") > 3).alias("kept"))

    monkeypatch.setattr(site_quality, "site_quality", long_texts)
    result = lambda df: sorted(((r.doc_id or 0, r.text) for r in df.collect()))
    good = corpus_pipeline.good_documents(spark, docs, scratch)
    assert seen == [4] and result(good) == sorted((i or 0, text) for i, text in ROWS if text != "bad")
    once = {(i or 0, text) for i, text in ROWS if text != "bad"}
    distinct = corpus_pipeline.distinct_documents(spark, good, scratch)
    assert result(distinct) == sorted(once - {(2, "the new text is longer")})
    assert result(corpus_pipeline.dissimilar_documents(spark, good, scratch)) == sorted(once - {(9, "The NEW text is longer")})
    mixed = corpus_pipeline.mixed_documents(spark, distinct, scratch)
    assert mixed.columns == docs.columns and result(mixed) == result(distinct)
