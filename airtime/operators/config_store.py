"""Applying batches of layout change requests and reset requests to the
saved-config snapshot.

A change is accepted when its role is exactly 'admin', it names a tenant
and its layout is a JSON object.  Per tenant the accepted change with the
latest ``changed_at`` (then the larger ``seq``) wins, whatever order the
requests arrived in.  The winner is a ``max`` aggregate, so it is computed
map-side first and a tenant with very many requests never gathers on one
task; replaying a batch on its own result changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.layout_json import is_json_object

SNAPSHOT_COLUMNS = ["id", "client_id", "layout_json", "updated_at", "created_at"]


def rejection_reason():
    """The first rule a change request breaks, or NULL when it is accepted."""
    return (F.when(F.coalesce(F.col("role") != "admin", F.lit(True)), F.lit("not_admin"))
            .when(F.coalesce(F.col("client_id") == "", F.lit(True)), F.lit("missing_client"))
            .when(~is_json_object(F.col("layout_json")), F.lit("missing_layout")))


def accepted_changes(changes: DataFrame) -> DataFrame:
    return changes.where(rejection_reason().isNull())


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Distinct change requests that may not be applied, with the reason."""
    return (changes.distinct().withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull())
            .select("seq", "client_id", "changed_at", "reason"))


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per tenant, the accepted change with the latest changed_at, then the
    larger seq (identical repeated rows count once by construction)."""
    best = accepted_changes(changes).groupBy("client_id").agg(
        F.max(F.struct("changed_at", "seq", "layout_json")).alias("w"))
    return best.select("client_id", F.col("w.changed_at").alias("changed_at"),
                       F.col("w.seq").alias("seq"), F.col("w.layout_json").alias("layout_json"))


def merge_configs(configs: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the winning change of each tenant into the snapshot: the
    layout text is replaced, ``id`` and ``created_at`` are kept,
    ``updated_at`` becomes the change time; a new tenant gets
    ``id = md5(client_id)``.  Tenants without a change are copied."""
    return apply_winners(configs, winning_changes(changes))


def apply_winners(configs: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply one winning change per tenant (client_id, changed_at,
    layout_json) to the snapshot."""
    wins = winners.select(
        "client_id", F.col("changed_at").alias("w_changed_at"),
        F.col("layout_json").alias("w_layout_json"))
    joined = configs.join(wins, "client_id", "full")
    has_win = F.col("w_changed_at").isNotNull()
    return joined.select(
        F.coalesce(F.col("id"), F.md5(F.col("client_id"))).alias("id"),
        "client_id",
        F.when(has_win, F.col("w_layout_json")).otherwise(F.col("layout_json")).alias("layout_json"),
        F.when(has_win, F.col("w_changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("created_at"), F.col("w_changed_at")).alias("created_at"))


def layouts_as_of(configs: DataFrame, changes: DataFrame, t) -> DataFrame:
    """The snapshot as it stood at time ``t``: only changes made by then."""
    return merge_configs(configs, changes.where(F.col("changed_at") <= F.lit(t).cast("timestamp")))


def reset_configs(configs: DataFrame, resets: DataFrame) -> DataFrame:
    """Drop the saved configs of tenants with a reset request (exact match)."""
    return configs.join(resets.select("client_id").distinct(), "client_id", "left_anti") \
        .select(*SNAPSHOT_COLUMNS)


def layouts_in_force(moments: DataFrame, configs: DataFrame, changes: DataFrame, resets: DataFrame) -> DataFrame:
    """``moments`` (``client_id`` and the time ``at``, other columns kept) with
    the ``layout_json`` that the tenant had saved by then; NULL where it had none
    or had reset it since.

    Each tenant's changes, resets and moments are put in order of time once,
    and every moment takes the last change and reset before it.  So neither
    is ever paired with all moments of a tenant."""
    change = F.struct(F.col("changed_at").alias("updated_at"), "layout_json")
    events = (accepted_changes(changes).select("client_id", F.col("changed_at").alias("at"), F.lit(0).alias("turn"), "seq",
                                               change.alias("change"))
              .unionByName(resets.select("client_id", F.col("requested_at").alias("at"), F.lit(0).alias("turn"),
                                         F.col("requested_at").alias("reset_at")), allowMissingColumns=True)
              .unionByName(moments.select("client_id", "at", F.lit(1).alias("turn"), F.struct(*moments.columns).alias("moment")),
                           allowMissingColumns=True))
    past = Window.partitionBy("client_id").orderBy("at", "turn", "seq").rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumns({"change": F.last("change", ignorenulls=True).over(past), "reset_at": F.max("reset_at").over(past)})
    saved = configs.select("client_id", "created_at", F.struct("updated_at", "layout_json").alias("saved"))
    row = F.coalesce("change", F.when(F.col("created_at") <= F.col("at"), F.col("saved")))
    return (known.where("moment is not null").join(saved, "client_id", "left").withColumn("row", row)
            .select("moment.*", F.when(F.coalesce(F.col("reset_at") <= F.col("row.updated_at"), F.lit(True)),
                                       F.col("row.layout_json")).alias("layout_json")))
