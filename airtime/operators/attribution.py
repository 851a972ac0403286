"""What stations, creatives and dayparts each contribute to responses.

The responses of a spot are modelled as the product of one factor each for its
station, creative and daypart.  The factors are found by proportional fitting:
each dimension in turn is scaled until its values meet their actual responses,
until all three do.

Tenants don't affect each other.  One with few distinct combinations is fitted
within a task, so that all of its rounds need one shuffle.  A larger one is
spread over the tasks: each of its steps is a join and an aggregation."""

from __future__ import annotations

from functools import reduce
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.filters import drop_unknown
from airtime.session import materialize

DIMENSIONS = ["station", "creative", "daypart"]
#: Expected responses may miss the actual ones by this share, or by this number.
TOLERANCE = 0.01
#: Fitting needs tens of rounds, and more only when responses are very lopsided.
MOST_ROUNDS = 1000
#: Distinct combinations of a tenant that one task may hold, at some 200 bytes each.
TASK_CELLS = 1_000_000
FACTORS = "client_id string, dimension string, value string, spots bigint, responses double, factor double"


def with_factors(cells: DataFrame, factors: dict[str, DataFrame]) -> tuple[DataFrame, Column]:
    """``cells`` joined with ``factors``, and the product of those factors and
    the cell's spots."""
    joined = reduce(lambda rows, dim: rows.join(
        factors[dim].select("client_id", dim, F.col("factor").alias(f"{dim}_factor")), ["client_id", dim]), factors, cells)
    return joined, reduce(lambda a, b: a * b, [F.col(f"{dim}_factor") for dim in factors], F.col("spots").cast("double"))


def fitted(cells: DataFrame, others: dict[str, DataFrame], dim: str) -> DataFrame:
    """The factors of one dimension that meet its responses, given those of the
    ``others``; 0 for a value without responses."""
    rows, expected = with_factors(cells, others)
    sums = rows.groupBy("client_id", dim).agg(F.sum("spots").alias("spots"), F.sum("responses").alias("responses"),
                                              F.sum(expected).alias("expected"))
    factor = F.when(F.col("responses") > 0, F.col("responses").cast("double") / F.col("expected")).otherwise(0.0)
    return sums.select("client_id", dim, "spots", "responses", factor.alias("factor"))


def is_fitted(cells: DataFrame, factors: dict[str, DataFrame]) -> bool:
    """Whether the expected responses of every value are close to the actual ones."""
    rows, expected = with_factors(cells, factors)
    sets = [[F.col("client_id"), F.col(dim)] for dim in factors]
    sums = rows.withColumn("expected", expected).groupingSets(sets, "client_id", *factors).agg(
        F.sum("responses").cast("double").alias("actual"), F.sum("expected").alias("expected"))
    missed = F.abs(F.col("expected") - F.col("actual")) > F.greatest(F.col("actual") * TOLERANCE, F.lit(TOLERANCE))
    return sums.filter(missed).isEmpty()


def fitted_together(cells: DataFrame) -> DataFrame:
    """The factors of all tenants in ``cells``, every step spread over the tasks."""
    factors: dict[str, DataFrame] = {}
    for _ in range(MOST_ROUNDS):
        for dim in DIMENSIONS:
            factors[dim] = materialize(fitted(cells, {d: f for d, f in factors.items() if d != dim}, dim))
        if is_fitted(cells, factors):
            return reduce(DataFrame.unionByName, [factors[dim].select(
                "client_id", F.lit(dim).alias("dimension"), F.col(dim).alias("value"), "spots",
                F.col("responses").cast("double").alias("responses"), "factor") for dim in DIMENSIONS])
    raise RuntimeError(f"response factors did not settle in {MOST_ROUNDS} rounds")


def fitted_tenant(cells: pa.Table) -> pa.Table:
    """The factors of one tenant, by the same steps as :func:`fitted_together`."""
    sums = [cells.group_by(dim).aggregate([("spots", "sum"), ("responses", "sum")]) for dim in DIMENSIONS]
    places = [pc.index_in(cells[dim], own[dim]).to_numpy() for dim, own in zip(DIMENSIONS, sums, strict=True)]
    actual = [own["responses_sum"].cast(pa.float64()).to_numpy() for own in sums]
    spots, factors = cells["spots"].to_numpy(), [np.ones(len(own)) for own in sums]

    def expected(dim: int, others: list[int]) -> np.ndarray:
        return np.bincount(places[dim], spots * prod(factors[other][places[other]] for other in others))

    dims = range(len(DIMENSIONS))
    for _ in range(MOST_ROUNDS):
        for dim in dims:
            factors[dim] = np.divide(actual[dim], expected(dim, [other for other in dims if other != dim]),
                                     out=np.zeros(len(actual[dim])), where=actual[dim] > 0)
        if all((np.abs(expected(dim, [*dims]) - actual[dim]) <= np.maximum(actual[dim] * TOLERANCE, TOLERANCE)).all() for dim in dims):
            return pa.concat_tables([pa.table({
                "client_id": pa.repeat(cells["client_id"][0], len(own)), "dimension": pa.repeat(DIMENSIONS[dim], len(own)),
                "value": own[DIMENSIONS[dim]], "spots": own["spots_sum"], "responses": actual[dim], "factor": factors[dim]})
                for dim, own in enumerate(sums)])
    raise RuntimeError(f"response factors did not settle in {MOST_ROUNDS} rounds")


def response_drivers(spots: DataFrame, task_cells: int = TASK_CELLS) -> DataFrame:
    """One row per tenant, ``dimension`` and ``value`` with its ``spots``, their
    ``responses`` and its ``factor``.

    Only spots whose station, creative and daypart are all known take part;
    negative responses count as 0.  Over a tenant's spots, creative factors and
    daypart factors each average 1, so a station's factor reads as responses per
    spot with an average creative and daypart."""
    cells = materialize(drop_unknown(spots, DIMENSIONS).groupBy("client_id", *DIMENSIONS).agg(
        F.count("*").alias("spots"), F.sum(F.greatest("responses", F.lit(0))).alias("responses")))
    large = materialize(cells.groupBy("client_id").count().where(F.col("count") > task_cells).select("client_id"))
    found = cells.join(large, "client_id", "left_anti").groupBy("client_id").applyInArrow(fitted_tenant, FACTORS)
    if not large.isEmpty():
        found = found.unionByName(fitted_together(materialize(cells.join(large, "client_id", "left_semi"))))
    return averaged(materialize(found))


def averaged(factors: DataFrame) -> DataFrame:
    """``factors`` with creatives and dayparts scaled to an average of 1 per spot
    and stations by the inverse."""
    total = lambda dim, value: F.sum(F.when(F.col("dimension") == dim, value))
    means = factors.groupBy("client_id").agg(*[
        (total(dim, F.col("factor") * F.col("spots")) / total(dim, F.col("spots"))).alias(f"{dim}_mean") for dim in ("creative", "daypart")])
    scale = (F.when(F.col("dimension") == "station", F.col("creative_mean") * F.col("daypart_mean"))
             .when(F.col("dimension") == "creative", 1 / F.col("creative_mean")).otherwise(1 / F.col("daypart_mean")))
    return factors.join(means, "client_id").select(
        "client_id", "dimension", "value", "spots", "responses",
        F.when(F.col("responses") > 0, F.col("factor") * scale).otherwise(0.0).alias("factor"))
