"""Web archives that store every payload once.

An archive is a folder with two Parquet tables.  ``payloads`` holds each
distinct payload under its SHA-256 digest.  ``records`` holds the exact WARC
header block of every record and the digest of its payload.  Joining them
gives back the original records.  A payload read back must have the digest
it is stored under, or the job fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are written once; later records revisit them.
REVISIT_BYTES = 1000
WARC_DATE = "1970-01-01T00:00:00Z"


def header_line(name: str, value: Column) -> Column:
    """``name: value`` and a line end; nothing where the value is null.  Line
    breaks in the value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def field(name: str) -> Column:
    """The value of a header line, null where there is none."""
    return F.nullif(F.regexp_extract("header", f"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def write_archive(pages: DataFrame, path: str, date: str = WARC_DATE) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``,
    ``html``) to the new folder ``path``.

    Of records with equal payloads of at least 1000 bytes, the one with the
    largest ``page_id`` is a response and the others revisit it; all smaller
    ones are responses.  A null html is an empty payload, a null url or id
    leaves out its header line, and a row without an id revisits only pages
    that have one.  ``date`` is the capture time for all records."""
    records = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                           F.coalesce("html", F.lit("")).cast("binary").alias("payload")).select(
        "page_id", "url", "payload", F.sha2("payload", 256).alias("digest"))
    payloads = records.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("page_id").alias("keep_id"))
    payloads.write.option("compression", "zstd").parquet(f"{path}/payloads")

    stored = records.sparkSession.read.parquet(f"{path}/payloads").select(
        "digest", "keep_id", F.octet_length("payload").alias("n_bytes"), F.sha1("payload").alias("sha1"))
    revisit = (F.col("n_bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("keep_id"))
    page = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        header_line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header_line("WARC-Record-ID", page(F.col("page_id"))),
        header_line("WARC-Date", F.lit(date)),
        header_line("WARC-Target-URI", F.col("url")),
        header_line("WARC-Refers-To", F.when(revisit, page(F.col("keep_id")))),
        header_line("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        header_line("Content-Type", F.lit("text/html")),
        header_line("Content-Length", F.when(revisit, 0).otherwise(F.col("n_bytes"))))
    (records.select("page_id", "url", "digest").join(stored, "digest").select("digest", header.alias("header"))
     .write.option("compression", "zstd").parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, the ``header`` block as written, and of the full payload,
    for revisits too, ``payload``, ``payload_bytes`` and ``payload_digest``
    (SHA-1, hex)."""
    digest = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.when(digest == F.col("digest"), digest).otherwise(damaged).alias("digest"), "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    page = lambda name: F.regexp_extract(F.coalesce(field(name), F.lit("")), "(-?[0-9]+)>", 1)
    return spark.read.parquet(f"{path}/records").join(payloads, "digest").select(
        F.nullif(page("WARC-Record-ID"), F.lit("")).cast("bigint").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        F.nullif(page("WARC-Refers-To"), F.lit("")).cast("bigint").alias("refers_to"),
        "header", "payload", "payload_bytes", "payload_digest")


def record_bytes() -> Column:
    """The original record of a row of :func:`read_archive`: header, payload
    (none in a revisit) and the closing line ends."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header").cast("binary"), F.lit(b"\r\n"), body, F.lit(b"\r\n\r\n"))
