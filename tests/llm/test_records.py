from hashlib import sha1

import numpy as np
from pyspark.sql import functions as F

from airtime.llm import mixing, quotation, site_quality, topk, warc_archive


def test_archive_returns_all_records(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, "x"), (4, "u", "x"), (5, "u", None),
             (None, "u", long)]
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), scratch + "/w")
    read = warc_archive.read_archive(spark, scratch + "/w")
    rows = {row.page_id: row for row in read.withColumn("record", warc_archive.record_bytes()).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), None: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha1(payload).hexdigest())
        body = b"" if row.record_type == "revisit" else payload
        assert row.record == row.header.encode() + b"\r\n" + body + b"\r\n\r\n"
    assert spark.read.parquet(scratch + "/w/payloads").count() == 3


def test_replies_follow_what_they_quote(spark):
    """A mail thread made up for the test."""
    mails = [(1, 0, "user", "Shall we meet?\nOn Monday?"), (1, 1, "user", "Another topic"),
             (1, 2, "assistant", "> on  monday?\nYes"), (1, 3, "user", ">> Shall we meet?\n> Yes\n> never written\nGood"),
             (1, 4, None, "> Another topic\nWell"), (1, 5, "user", None), (None, 0, "user", "> Yes\nlost")]
    rows = quotation.reply_ordered(spark.createDataFrame(mails, "conv_id int, turn int, role string, text string"))
    found = [(r.turn, r.thread, r.depth, r.parent, r.text) for r in rows.collect() if r.conv_id]
    assert found == [(0, 0, 0, None, "Shall we meet?\nOn Monday?"), (2, 0, 1, 0, "Yes"), (3, 0, 2, 2, "Good"),
                     (1, 1, 0, None, "Another topic"), (4, 1, 1, 1, "Well"), (5, 5, 0, None, "")]


def test_wrapped_and_repeated_quotes_find_their_message(spark, monkeypatch):
    """Mails made up for the test; turns 0 and 2 are equal."""
    mails = [(0, "Any news?"), (1, "The first line is long\nand the second ends here.\n\nBye"), (2, "Any news?"),
             (3, "> The first line\n> is long and the second\n> ends here.\nThanks"), (4, "> Any news?\nNone"),
             (5, "> The first line is\n> long and the second ends\n> here. Bye\nSee you"), (6, ""), (7, ">> Any\n>> news?\nNo")]
    rows = spark.createDataFrame([(1, turn, "user", text) for turn, text in mails],
                                 "conv_id int, turn int, role string, text string")
    for span in (256, 2):
        monkeypatch.setattr(quotation, "SPAN_TURNS", span)
        found = {r.turn: r.parent for r in quotation.reply_ordered(rows).collect()}
        assert found == {0: None, 1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: None, 7: 2}


def test_mix_meets_its_targets(spark, docs, nothing):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "mid").alias("source"))
    found = mixing.mix_sources(rows).collect()
    assert sorted(found) == sorted(mixing.mix_sources(rows.repartition(5)).collect())
    sizes = {s: sum(r.size for r in found if r.source == s) for s in ("big", "mid", None)}
    total = sum(sizes.values())
    rest = total - 3 * sizes[None] if total / 2 > 3 * sizes[None] else total / 2
    targets = {None: total - rest, "big": rest / 3, "mid": rest * 2 / 3}
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert abs(own[0].target - target) < 1e-6 and own[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in own) - target) <= 0.01 * target
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    assert mixing.mix_sources(docs).count() == 14 and mixing.mix_sources(nothing).count() == 0


def test_small_sources_meet_their_targets_in_long_slots(spark, monkeypatch):
    """One of the small sources is a single document."""
    rows = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40 + 1).cast("int")).alias("text"),
        F.when(F.col("id") == 7, "a").when(F.col("id") < 30, "d").when(F.col("id") < 60, "f")
        .when(F.col("id") % 2 == 0, "b").otherwise("e").alias("source"))
    for bits in (3, 20):
        monkeypatch.setattr(mixing, "SLOT_BITS", bits)
        found = mixing.mix_sources(rows).collect()
        for source in "abdef":
            own = [r for r in found if r.source == source]
            assert 0 <= sum(r.taken for r in own) - own[0].target < 1
            assert abs(sum(len(r.places) * r.size for r in own) - own[0].target) <= 40
        assert all(0 <= r.taken <= 3 * r.size and len(r.places) <= 3 for r in found)
        uses = sorted((place, r.source, r.size) for r in found for place in r.places)
        assert all(len(r.places) == len(set(r.places)) for r in found)
        if bits == 20:  # every prefix of the mix is close to the targets
            target, taken, total = {r.source: r.target for r in found}, dict.fromkeys("abdef", 0), 0
            for _, source, size in uses:
                taken[source], total = taken[source] + size, total + size
                share = total / sum(target.values())
                assert all(abs(taken[s] - share * target[s]) <= 400 for s in taken)


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 100)
    random = np.random.default_rng(1)
    rows = [(i, row.tolist()) for i, row in enumerate(random.normal(0, 0.3, (250, 8)).round(1))]
    odd = [(250, None), (251, [1.0, None]), (252, [float("nan")]), (253, [float("inf")]), (254, [0.5])]
    vectors = topk.quantise(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"))
    whole = {i: np.floor(np.pad(np.array(v), (0, 8 - len(v))) * 256) for i, v in [*rows, odd[-1]]}
    expected = []
    for query in range(0, 250, 50):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect())) == expected
    assert topk.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_large_scores_are_exact(spark):
    rows = [(0, [1e7, 0.5, 0.0]), (1, [1e7, 0.5, 0.0]), (2, [1e7, 0.25, 1.0]), (3, [-1e7, 0.0, 0.0]), (4, [1e12, 1e12, 0.0])]
    vectors = topk.quantise(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    whole = [[int(x * 256) for x in row] for _, row in rows]
    score = lambda a, b: max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(whole[a], whole[b], strict=True))))
    found = topk.top_k(vectors, vectors.filter("vec_id = 0"), 4).collect()
    assert sorted((r.vec_id, r.score) for r in found) == [(i, score(0, i)) for i in range(1, 5)]


def test_no_task_gets_more_queries_than_a_batch(spark, monkeypatch):
    whole = topk.search_block

    def search_few(queries, *others):
        assert len(queries) <= 10
        return whole(queries, *others)

    monkeypatch.setattr(topk, "search_block", search_few)
    monkeypatch.setattr(topk, "SENT_QUERIES", 10, raising=False)
    vectors = topk.quantise(spark.range(45).coalesce(1).select(
        F.col("id").alias("vec_id"), F.array(F.col("id").cast("double")).alias("embedding")))
    found = {(r.query_id, r.vec_id) for r in topk.top_k(vectors, vectors, 1).collect()}
    assert found == {(i, 44 if i < 44 else 43) for i in range(1, 45)} | {(0, 1)}


def test_classifier_is_right_on_held_out_documents(spark, docs, nothing):
    """Made-up prose and shouting; every second document is labelled."""
    words = F.transform(F.sequence(F.lit(1), (F.col("id") % 40 + 9).cast("int")),
                        lambda i: F.substring(F.sha2((F.col("id") * 100 + i).cast("string"), 256), 1, 5))
    text = F.array_join(words, " ")
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 < 5, text).otherwise(
        F.replace(F.upper(text), F.lit(" "), F.lit("!! "))).alias("text"), F.lit("h").alias("source"),
        (F.col("id") % 3).cast("string").alias("lang"))
    labels = rows.filter("doc_id % 2 = 0").select("doc_id", F.when(F.col("doc_id") % 7 < 5, 1).otherwise(0).alias("quality"))
    found = site_quality.site_quality(rows, labels, "source", "lang").filter("doc_id % 2 = 1").collect()
    assert len(found) == 200 and all(r.kept == (r.doc_id % 7 < 5) for r in found)
    assert all(r.kept for r in site_quality.site_quality(docs, labels.limit(0), "source", "size").collect())
    assert site_quality.site_quality(nothing, labels, "source", "size").count() == 0
