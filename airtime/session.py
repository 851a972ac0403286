"""Session construction and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.airtime.output.dir"
SPREAD_CONF = "spark.airtime.spread.scans"


def build_session(app_name: str = "airtime", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, AQE on, UI off.

    On a cluster the master and the checkpoint folder come from the
    submitting environment; ``master`` is only for local runs.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return tune(spark)


# Whole-stage code generation falls back to per-expression code for
# methods the JVM would refuse to JIT-compile (over 8000 bytecodes); the
# many regular expressions of raw-text cleaning otherwise produce such a
# method and run interpreted.
JOB_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings these jobs are designed for, unless the
    session already overrides them."""
    for key, value in JOB_SETTINGS.items():
        current = spark.conf.get(key, None)
        if current in (None, "65535"):
            spark.conf.set(key, value)
    return spark


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan over all cores when the setting
    ``spark.airtime.spread.scans`` is true.  That helps CPU-heavy parsing of
    small inputs with few row groups; it is off by default, as it adds a
    shuffle."""
    if df.sparkSession.conf.get(SPREAD_CONF, "false") == "true":
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write a result that several outputs read to a new Parquet table in the
    shared checkpoint folder and read it back: it is computed once, its
    lineage is cut, and it survives the loss of executors."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/airtime-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, laptops) the
    session gets a fresh folder, once; on a cluster an unset folder is an
    error, because a machine-local folder would not survive the loss of an
    executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="airtime-ckpt-"))
    return context.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables: ``spark.airtime.output.dir`` or, when that
    is unset, a folder inside the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/airtime-output"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"
