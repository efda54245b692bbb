"""Profiling the fraud training set: the seeded split and the tables behind
the notebook's plots.

Every profile is a handful of aggregates over a long ``(split, column,
value)`` view, so one scan serves all columns and the shuffle carries only
partial aggregates.  Nothing collects the values of a group into one task:

* the split ranks rows by a seeded hash through bucket counts, and only the
  one bucket per label that straddles the 30% cut is ordered row by row;
* exact quartiles are found by distributed selection (``exact_ranks``):
  equal-width bin counts narrow each wanted rank to a value range until the
  range is small, and only that range is sorted;
* kernel densities sum up values in narrow bins by their powers, and only the
  bins meet the points of the curve.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rowtext import seeded_hash
from ledgerspark.session import stored
from ledgerspark.sources.tables import read_table

NUMERIC = ("amount", "surplus", "year", "month", "day", "hour", "minute", "isFraud")
CATEGORIES = ("isFraud", "type", "method")
SPREAD = ("amount", "surplus")
CROSSTAB_FEATURES = ("method", "type", "year", "month", "day", "hour")
LABEL = "isFraud"
DENSITY_ORDER = 8
TEST_SHARE_TENTHS = 3  # 30% of each label is held out


# Seeded stratified split.


def stratified_split(df: DataFrame, label: str = LABEL, seed: int = 0, hashed: list[str] | None = None) -> DataFrame:
    """Add ``split``: per label, the first round-half-up(0.3 n) rows in seeded
    hash order are 'test', the rest 'train'.  The hash covers the columns
    ``hashed``, by default all.

    Rows are bucketed by the hash's leading 20 bits.  Bucket counts (a tiny,
    partially aggregated table) locate, per label, the bucket that holds the
    cut and how many of its rows fall before it; rows of other buckets are
    labelled by comparison alone, and only that bucket is ranked."""
    cols = df.columns
    d = df.withColumn("_h", seeded_hash(df, seed, hashed or cols)).withColumn(
        "_b", F.conv(F.substring("_h", 1, 5), 16, 10).cast("int")
    )
    counts = d.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_label = Window.partitionBy(label)
    upto = per_label.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = (
        counts.withColumn("_cum", F.sum("_c").over(upto))
        .withColumn("_n", F.sum("_c").over(per_label))
        .withColumn("_cut", F.floor((F.col("_n") * TEST_SHARE_TENTHS + 5) / 10))
        .where(F.col("_cum") >= F.col("_cut"))
    )
    first = Window.partitionBy(label).orderBy("_b")
    edge = (
        cum.withColumn("_r", F.row_number().over(first))
        .where("_r = 1")
        .select(
            F.col(label).alias("_label"),
            F.col("_b").alias("_edge"),
            (F.col("_cut") - (F.col("_cum") - F.col("_c"))).alias("_need"),
        )
    )
    # At most one row per label value: a bounded broadcast.
    j = d.join(F.broadcast(edge), d[label].eqNullSafe(edge["_label"]), "left")
    inside = j.where(F.col("_b") == F.col("_edge"))
    ranked = inside.withColumn(
        "split",
        F.when(
            F.row_number().over(Window.partitionBy("_label", "_b").orderBy("_h")) <= F.col("_need"),
            F.lit("test"),
        ).otherwise(F.lit("train")),
    )
    outside = j.where(~(F.col("_b") == F.col("_edge"))).withColumn(
        "split", F.when(F.col("_b") < F.col("_edge"), F.lit("test")).otherwise(F.lit("train"))
    )
    return ranked.select(*cols, "split").unionByName(outside.select(*cols, "split"))


def fraud_split(spark: SparkSession, root: str) -> DataFrame:
    return stratified_split(read_table(spark, root, "fraud_training"))


def stored_split(spark: SparkSession, root: str) -> DataFrame:
    """The split computed once, for work that reads it several times."""
    return stored(fraud_split(spark, root))


# Long views.


def long_numeric(df: DataFrame, columns=NUMERIC) -> DataFrame:
    """``(split, column, value double)`` for the values of ``columns`` that are
    neither NULL nor NaN (a NaN is a missing value, as in pandas)."""
    return (
        df.select("split", *[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot("split", list(columns), "column", "value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def long_text(df: DataFrame, columns, key: str = "split") -> DataFrame:
    return (
        df.select(key, *[F.col(c).cast("string").alias(c) for c in columns])
        .unpivot(key, list(columns), "column", "value")
        .where(F.col("value").isNotNull())
    )


# Exact order statistics by distributed selection.


def exact_ranks(long: DataFrame, targets: DataFrame, bins: int = 1024, small: int = 200_000) -> DataFrame:
    """Value at 0-based rank ``k`` of each ``(split, column)`` group.

    ``targets`` has ``(split, column, t, k)``; the result has ``(split,
    column, t, v)``.  Each round counts the values of every open target's
    range in ``bins`` equal-width bins (one filtered scan, partial
    aggregation, at most targets x bins result rows), and keeps the bin that
    holds the rank.  A target closes when its range holds one distinct
    value or at most ``small`` rows, which are then ordered in one window
    partition per target."""
    spark = long.sparkSession
    stats = long.groupBy("split", "column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    state = {
        (r["split"], r["column"], r["t"]): [r["k"], r["lo"], r["hi"], 0]
        for r in targets.join(stats, ["split", "column"]).collect()
    }
    done: dict = {}
    closing: dict = {}
    while state:
        open_rows = [(s, c, t, lo, hi) for (s, c, t), (_, lo, hi, _) in state.items()]
        rng = spark.createDataFrame(open_rows, "split string, column string, t int, lo double, hi double")
        j = long.join(F.broadcast(rng), ["split", "column"]).where(F.col("value").between(F.col("lo"), F.col("hi")))
        scaled = (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins)
        b = F.when(F.col("hi") > F.col("lo"), F.least(F.floor(scaled), F.lit(bins - 1))).otherwise(F.lit(0))
        counts = (
            j.groupBy("split", "column", "t", b.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("bmin"), F.max("value").alias("bmax"))
            .collect()
        )
        by_target: dict = {}
        for r in counts:
            by_target.setdefault((r["split"], r["column"], r["t"]), []).append(r)
        for key, rows in by_target.items():
            k, _, _, below = state[key]
            for r in sorted(rows, key=lambda x: x["b"]):
                if below + r["n"] > k:
                    if r["bmin"] == r["bmax"]:
                        done[key] = r["bmin"]
                    elif r["n"] <= small:
                        closing[key] = (k - below, r["bmin"], r["bmax"])
                    else:
                        state[key] = [k, r["bmin"], r["bmax"], below]
                        break
                    del state[key]
                    break
                below += r["n"]
    result = spark.createDataFrame(
        [(s, c, t, v) for (s, c, t), v in done.items()], "split string, column string, t int, v double"
    )
    if closing:
        rng = spark.createDataFrame(
            [(s, c, t, k, lo, hi) for (s, c, t), (k, lo, hi) in closing.items()],
            "split string, column string, t int, k long, lo double, hi double",
        )
        j = long.join(F.broadcast(rng), ["split", "column"]).where(F.col("value").between(F.col("lo"), F.col("hi")))
        w = Window.partitionBy("split", "column", "t").orderBy("value")
        picked = j.withColumn("_i", F.row_number().over(w) - 1).where(F.col("_i") == F.col("k"))
        result = result.unionByName(picked.select("split", "column", "t", F.col("value").alias("v")))
    return result


def numeric_summary(split_df: DataFrame, columns=NUMERIC) -> DataFrame:
    """count, mean, sample std, min, exact linear-interpolated quartiles, max."""
    long = long_numeric(split_df, columns)
    base = long.groupBy("split", "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    probs = ((25, 0.25), (50, 0.5), (75, 0.75))
    positions = []
    for pct, p in probs:
        pos = F.lit(p) * (F.col("count") - 1)
        positions.append(F.struct(F.lit(pct).alias("pct"), F.floor(pos).alias("k0"), pos.alias("pos")))
    pos_tbl = base.select("split", "column", "count", F.inline(F.array(*positions)))
    targets = pos_tbl.select(
        "split", "column", (F.col("pct") * 10).cast("int").alias("t"), F.col("k0").alias("k")
    ).unionByName(
        pos_tbl.select(
            "split",
            "column",
            (F.col("pct") * 10 + 1).cast("int").alias("t"),
            F.least(F.col("k0") + 1, F.col("count") - 1).alias("k"),
        )
    )
    vals = exact_ranks(long, targets)
    lo_v = vals.select("split", "column", (F.col("t") / 10).cast("int").alias("pct"), F.col("v").alias("v0")).where(
        F.col("t") % 10 == 0
    )
    hi_v = vals.select("split", "column", (F.col("t") / 10).cast("int").alias("pct"), F.col("v").alias("v1")).where(
        F.col("t") % 10 == 1
    )
    q = (
        pos_tbl.join(lo_v, ["split", "column", "pct"])
        .join(hi_v, ["split", "column", "pct"])
        .select(
            "split",
            "column",
            "pct",
            (F.col("v0") + (F.col("pos") - F.col("k0")) * (F.col("v1") - F.col("v0"))).alias("q"),
        )
        .groupBy("split", "column")
        .pivot("pct", [25, 50, 75])
        .agg(F.first("q"))
        .withColumnsRenamed({"25": "q25", "50": "q50", "75": "q75"})
    )
    out = base.join(q, ["split", "column"], "left")
    return out.select("split", "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_quartiles(split_df: DataFrame, columns=NUMERIC, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from the mergeable quantile sketch: rank error at most n/accuracy."""
    long = long_numeric(split_df, columns)
    agg = long.groupBy("split", "column").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"),
    )
    return agg.select(
        "split",
        "column",
        "count",
        F.col("qs")[0].alias("q25"),
        F.col("qs")[1].alias("q50"),
        F.col("qs")[2].alias("q75"),
    )


def category_counts(split_df: DataFrame, columns=CATEGORIES) -> DataFrame:
    return long_text(split_df, columns).groupBy("split", "column", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def _ranges(long: DataFrame) -> DataFrame:
    return long.groupBy("split", "column").agg(
        F.count("value").alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.stddev_samp("value").alias("s"),
    )


def histograms(split_df: DataFrame, columns=SPREAD, bins: int = 15) -> DataFrame:
    """Equal-width bins between each group's min and max; empty bins kept."""
    long = long_numeric(split_df, columns)
    rng = _ranges(long).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One row per split and column: a bounded broadcast.
    j = long.join(F.broadcast(rng.select("split", "column", "lo", "hi", "w")), ["split", "column"])
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))
    )
    counts = j.groupBy("split", "column", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("split", "column", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["split", "column", "bin"], "left").select(
        "split",
        "column",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _hermite(order: int) -> list[list[int]]:
    """Coefficients of the polynomials He_0 to He_order, lowest power first."""
    rows = [[1], [0, 1]]
    for k in range(1, order):
        before = rows[-2] + [0, 0]
        rows.append([a - k * b for a, b in zip([0, *rows[-1]], before)])
    return rows[: order + 1]


def density_curves(split_df: DataFrame, columns=SPREAD, points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth s n^(-1/5) on ``points`` grid points.

    Values are summed up in bins a quarter of the bandwidth wide, as the powers of
    their distance to the bin's middle.  These give the kernels of all values of
    a bin at any point by a series, which ``DENSITY_ORDER`` terms leave less than
    1e-10 of a kernel's peak short.  The work per value does not depend on the
    number of points, and there are few bins however many values."""
    long = long_numeric(split_df, columns)
    rng = _ranges(long).withColumn(
        "h", F.when((F.col("n") >= 2) & (F.col("s") > 0), F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    )
    # One row per split and column: a bounded broadcast.
    j = long.join(F.broadcast(rng.select("split", "column", "lo", "h")), ["split", "column"]).where("h IS NOT NULL")
    place = (F.col("value") - F.col("lo")) / F.col("h")
    binned = j.select("split", "column", place.alias("at"), F.floor(place * 4).alias("bin"))
    off = F.col("at") - (F.col("bin") + 0.5) / 4
    bins = binned.groupBy("split", "column", "bin").agg(*[F.sum(F.pow(off, F.lit(k))).alias(f"m{k}") for k in range(DENSITY_ORDER + 1)])
    shapes = _hermite(DENSITY_ORDER)
    series = [
        sum((F.col(f"m{k}") * (shapes[k][i] / math.factorial(k)) for k in range(i, DENSITY_ORDER + 1)), F.lit(0.0))
        for i in range(DENSITY_ORDER + 1)
    ]
    bins = bins.select("split", "column", "bin", *[c.alias(f"c{i}") for i, c in enumerate(series)])

    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid = rng.select("split", "column", "n", "lo", "hi", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    away = F.col("i") * step / F.col("h") - (F.col("bin") + 0.5) / 4
    near = grid.join(bins, ["split", "column"]).withColumn("a", away)
    curve = F.lit(0.0)
    for i in reversed(range(DENSITY_ORDER + 1)):
        curve = curve * F.col("a") + F.col(f"c{i}")
    sums = near.groupBy("split", "column", "i").agg(F.sum(F.exp(-F.col("a") * F.col("a") / 2) * curve).alias("ks"))
    out = grid.join(sums, ["split", "column", "i"], "left")
    return out.select(
        "split",
        "column",
        F.col("i").cast("int").alias("i"),
        (F.col("lo") + F.col("i") * step).alias("x"),
        F.when(
            F.col("h").isNotNull(),
            F.greatest("ks", F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))),
        ).alias("density"),
    )


def column_skewness(split_df: DataFrame, columns=SPREAD) -> DataFrame:
    """Bias-corrected sample skewness g sqrt(n(n-1))/(n-2), as pandas reports it."""
    long = long_numeric(split_df, columns)
    agg = long.groupBy("split", "column").agg(
        F.count("value").alias("n"),
        F.var_pop("value").alias("m2"),
        F.skewness("value").alias("g"),
    )
    n = F.col("n")
    return agg.select(
        "split",
        "column",
        n,
        F.when((n >= 3) & (F.col("m2") > 0), F.col("g") * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
    )


def correlation_matrix(split_df: DataFrame, columns=NUMERIC, split: str = "train") -> DataFrame:
    """Pearson correlation of every ordered column pair, pairwise complete, two decimals."""
    d = split_df.where(F.col("split") == split).select(*[F.col(c).cast("double").alias(c) for c in columns])
    exprs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a))
            xb = F.when(both, F.col(b))
            r = F.round(F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)), 2)
            exprs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.cast("double").alias("corr")))
    half = d.agg(F.array(*exprs).alias("m")).select(F.inline("m"))
    mirrored = F.array_distinct(F.array(
        F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b")),
        F.struct(F.col("b").alias("col_a"), F.col("a").alias("col_b")),
    ))
    return half.select(F.inline(mirrored), "corr")


def fraud_rate_crosstabs(split_df: DataFrame, features=CROSSTAB_FEATURES, split: str = "test") -> DataFrame:
    d = split_df.where(F.col("split") == split)
    long = (
        d.select(F.col(LABEL), *[F.col(c).cast("string").alias(c) for c in features])
        .unpivot(LABEL, list(features), "feature", "value")
        .where(F.col("value").isNotNull())
    )
    agg = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col(LABEL) == 1).alias("_fraud")
    )
    share = F.col("_fraud") / F.col("count")
    return agg.select("feature", "value", "count", share.alias("fraud_share"), (F.lit(1.0) - share).alias("clear_share"))


def duplicate_check(split_df: DataFrame) -> DataFrame:
    cols = [c for c in split_df.columns if c != "split"]
    groups = split_df.groupBy("split", *cols).agg(F.count(F.lit(1)).alias("_n"))
    agg = groups.groupBy("split").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    excess = F.col("rows") - F.col("distinct_rows")
    return agg.select(
        "split",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        excess.cast("bigint").alias("excess"),
        (excess > 0).alias("has_duplicates"),
    )


def _missing(df: DataFrame, c: str) -> Column:
    m = F.col(c).isNull()
    if df.schema[c].dataType.typeName() in ("double", "float"):
        m = m | F.isnan(F.col(c))
    return m


def null_counts(split_df: DataFrame) -> DataFrame:
    cols = [c for c in split_df.columns if c != "split"]
    agg = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_missing(split_df, c)).alias(c) for c in cols],
    )
    return agg.unpivot(["split", "rows"], cols, "column", "nulls").select(
        "split", "column", F.col("nulls").cast("bigint").alias("nulls"), F.col("rows").cast("bigint").alias("rows")
    )


# Jobs over the landed tables of one folder.


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    """The seeded 70/30 split of the fraud training set, label shares kept."""
    return fraud_split(spark, root)


def numeric_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return numeric_summary(stored_split(spark, root))


def approx_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_quartiles(fraud_split(spark, root))


def category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return category_counts(fraud_split(spark, root))


def histograms_job(spark: SparkSession, root: str) -> DataFrame:
    return histograms(stored_split(spark, root))


def density_curves_job(spark: SparkSession, root: str) -> DataFrame:
    return density_curves(stored_split(spark, root))


def column_skewness_job(spark: SparkSession, root: str) -> DataFrame:
    return column_skewness(fraud_split(spark, root))


def correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(fraud_split(spark, root))


def fraud_rate_crosstabs_job(spark: SparkSession, root: str) -> DataFrame:
    return fraud_rate_crosstabs(fraud_split(spark, root))


def duplicate_check_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_check(fraud_split(spark, root))


def null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return null_counts(fraud_split(spark, root))
