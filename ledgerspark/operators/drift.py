"""How far each month's transfers have moved from the data a model was trained on.

The measure is the population stability index: 0 for equal distributions; above 0.25
a model is usually trained anew.  Both sides are reduced to counts per bin before
anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import text
from ledgerspark.operators.profile import exact_ranks, long_numeric
from ledgerspark.plans.views import Warehouse

NUMBERS = ("amount", "surplus", "hour")
CATEGORIES = ("method", "type")
BINS = 10
SMALLEST_SHARE = 0.0001


def bin_bounds(training: DataFrame) -> dict[str, list[float]]:
    """The exact tenths of each number's known training values, at most nine each."""
    known = long_numeric(training.withColumn("split", F.lit("all")), NUMBERS)
    k = F.explode(F.sequence(F.lit(1), F.lit(BINS - 1)))
    targets = known.groupBy("split", "column").agg(F.count(F.lit(1)).alias("n")).select("split", "column", "n", k.alias("t"))
    ranks = targets.select("split", "column", "t", (F.ceil(F.col("t") * F.col("n") / BINS) - 1).alias("k"))
    bounds: dict[str, list[float]] = {c: [] for c in NUMBERS}
    for r in exact_ranks(known, ranks).collect():
        bounds[r["column"]].append(r["v"])
    return bounds


def _bins(bounds: dict[str, list[float]]) -> Column:
    """One ``(feature, bin)`` per feature of a row; a missing value is a bin of its own."""

    def number(c: str) -> Column:
        value = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        below = sum((F.when(value > F.lit(b), 1).otherwise(0) for b in bounds[c]), F.lit(0))
        return F.when(value.isNotNull(), below.cast("string"))

    found = {c: number(c) for c in NUMBERS} | {c: F.lower(text.strip(c)) for c in CATEGORIES}
    return F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), b.alias("bin")) for c, b in found.items())))


def feature_drift(transfers: DataFrame, training: DataFrame) -> DataFrame:
    """Stability index of each feature and month of ``transfers`` (``month`` and the
    five features) against all rows of ``training``."""
    bins = _bins(bin_bounds(training))
    trained = training.select(bins).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("m"))
    trained_rows = trained.groupBy("feature").agg(F.sum("m").alias("training_rows"))
    moved = transfers.select("month", bins).groupBy("feature", "month", "bin").agg(F.count(F.lit(1)).alias("n"))
    months = moved.groupBy("feature", "month").agg(F.sum("n").alias("transfers"))
    # Bins of the training data count in every month, also where no transfer falls into them.
    counts = moved.unionByName(months.join(trained, "feature").drop("transfers"), allowMissingColumns=True)
    per_bin = counts.groupBy("feature", "month", "bin").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "m")))
    shares = per_bin.join(months, ["feature", "month"]).join(trained_rows, "feature", "left")
    a = F.greatest(F.col("n") / F.col("transfers"), F.lit(SMALLEST_SHARE))
    b = F.greatest(F.col("m") / F.col("training_rows"), F.lit(SMALLEST_SHARE))
    return shares.groupBy("feature", "month").agg(
        F.first("transfers").alias("transfers"), F.sum((a - b) * F.log(a / b)).alias("psi")
    )


def feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every month's warehouse transfers from the fraud model's training data."""
    wh = Warehouse(spark, root)
    names = wh.purposes.select("typeID", F.col("name").alias("type"))
    transfers = wh.moneytransaction.join(names, "typeID", "left").select(
        F.trunc("createDate", "month").alias("month"), "amount", "surplus", F.hour("createDate").alias("hour"), "method", "type"
    )
    return feature_drift(transfers, wh.t.fraud_training)
