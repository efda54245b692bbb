"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  The document rates that reach it
while staying as close as possible to one copy each (in entropy, between none
and ``max_repeats`` copies) are exponentially tilted: the odds of a document
grow or shrink with its size, by one multiplier per source.  The multipliers
solve a convex dual, found by Newton steps whose sums are taken over the counts
of documents by source and size.  Rates are then rounded into whole copies by a
hash of the document's id.

Everything is DataFrame and SQL work; per-source tables are the only state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import WORD, read, small_side, stored

WEIGHTS = (3, 1, 2)  # of the sources in code point order, repeating
SHARE = 1.5  # words of the mix per word of the input
MAX_REPEATS = 2
TOLERANCE = 1e-6
MAX_STEPS = 50
MAX_TILT = 500.0
BINS = 4096  # steps of the threshold that rounds rates to copies
_DRAW = 1 << 30


def words(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """``source``, ``source_size``, ``documents``, ``target`` from counts ``n``
    by ``source`` and ``size``.  Targets follow the weights up to
    ``max_repeats`` times the source's size; the excess goes to the others."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    sources = stored(
        sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
        .withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(max_repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    order = Window.orderBy("full_at", "place")
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.select("full_at", "place", ((F.lit(share * total) - full_before) / weight_left).alias("level"))
    level = levels.where("level < full_at").agg(F.min_by("level", F.struct("full_at", "place"))).first()[0]
    target = F.col("most").cast("double") if level is None else F.least(F.col("weight") * F.lit(level), F.col("most").cast("double"))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _rate(max_repeats: int) -> Column:
    """One copy without a tilt (half a copy if there may be one at most)."""
    against = max_repeats / min(1.0, max_repeats / 2) - 1
    tilted = max_repeats / (1 + against * F.exp(-F.col("tilt") * F.col("size") / F.col("mean_size")))
    return F.when(F.col("full"), F.lit(float(max_repeats))).otherwise(tilted)


def balanced(sizes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` (per ``mean_size`` words) under
    which the expected words of each source meet its target.

    A Newton step that leaves the range in which the solution must lie is
    replaced by the middle of that range."""
    state = stored(targets.select(
        "*",
        F.coalesce(F.try_divide("target", "source_size") >= max_repeats * (1 - TOLERANCE), F.lit(False)).alias("full"),
        F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0)).alias("mean_size"),
        F.lit(0.0).alias("tilt"), F.lit(-MAX_TILT).alias("low"), F.lit(MAX_TILT).alias("high"), F.lit(1.0).alias("miss"),
    ))
    rate = F.col("rate")
    slope = F.col("n") * rate * (1 - rate / max_repeats) * F.col("size") * F.col("size") / F.col("mean_size")
    still = F.col("full") | (F.col("source_size") == 0)
    low = F.when(F.col("missing") > 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("missing") > 0, F.col("high")).otherwise(F.col("tilt"))
    newton = F.col("tilt") + F.try_divide("missing", "slope")
    few = small_side(state) is not state
    counts = sizes.withColumnRenamed("source", "of")
    for _ in range(MAX_STEPS):
        joined = counts.join(F.broadcast(state) if few else state, F.col("of").eqNullSafe(F.col("source")))
        state = stored(
            joined.withColumn("rate", _rate(max_repeats)).groupBy(*(c for c in state.columns if c != "miss")).agg(
                (F.col("target") - F.sum(F.col("n") * rate * F.col("size"))).alias("missing"), F.sum(slope).alias("slope"),
            ).withColumn("low", low).withColumn("high", high).select(
                *targets.columns, "full", "mean_size",
                F.when(still, F.col("tilt")).when((newton > F.col("low")) & (newton < F.col("high")), newton)
                .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
                "low", "high", F.when(still, 0.0).otherwise(F.abs("missing") / F.col("target")).alias("miss"),
            )
        )
        if (state.agg(F.max("miss")).first()[0] or 0) <= TOLERANCE:
            break
    return state


def _planned(
    docs: DataFrame, text: str, source: str, key: str, weights: tuple[float, ...], share: float, max_repeats: int
) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, so that its columns may
    have any names, beside ``size``, ``source_size``, ``target`` and ``copies``."""
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(_DRAW)) / _DRAW
    rows = docs.select(F.struct("*").alias("document"), words(text).alias("size"), draw.alias("_draw"), F.col(source).alias("_of"))
    drawn = stored(rows.select(F.col("_of").alias("source"), "size", "_draw"))
    sizes = stored(drawn.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    solved = balanced(sizes, source_targets(sizes, weights, share, max_repeats), max_repeats)

    rate = _rate(max_repeats)
    whole = F.floor(rate)
    step = F.least(F.floor(F.try_divide("_draw", rate - whole) * BINS), F.lit(16 * BINS))  # null if the rate is whole
    joined = drawn.withColumnRenamed("source", "_of").join(small_side(solved), F.col("_of").eqNullSafe(F.col("source")))
    steps = joined.groupBy("source", step.alias("step")).agg(
        F.sum("size").alias("words"), F.sum(whole * F.col("size")).alias("sure"), F.first("target").alias("target")
    )
    # Up to last_step documents get one more copy; flipping the step whose words
    # come closest to what is then missing or too much corrects for long documents.
    by_source = Window.partitionBy("source")
    taken = F.when(F.col("step") <= F.col("last_step"), F.col("words")).otherwise(0)
    cuts = (
        steps.select("source", "step", "words", (F.col("target") - F.sum("sure").over(by_source)).alias("open"))
        .where("step is not null")
        .withColumn("upto", F.sum("words").over(by_source.orderBy("step")))
        .withColumn("last_step", F.coalesce(F.max(F.when(F.col("upto") - F.col("words") / 2 <= F.col("open"), F.col("step"))).over(by_source), F.lit(-1)))
        .withColumn("gap", F.col("open") - F.sum(taken).over(by_source))
    )
    helps = ((F.col("step") > F.col("last_step")) == (F.col("gap") > 0)) & (F.col("words") < 2 * F.abs("gap"))
    nearest = F.struct(F.abs(F.abs("gap") - F.col("words")), "step")
    cuts = stored(cuts.groupBy(F.col("source").alias("cut_source")).agg(
        F.first("last_step").alias("last_step"), F.min_by(F.when(helps, F.col("step")), F.when(helps, nearest)).alias("flipped")
    ))
    plan = stored(solved.join(small_side(cuts), F.col("cut_source").eqNullSafe(F.col("source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "full", "tilt", "mean_size", "last_step", "flipped"
    ))
    flipped = F.coalesce(step == F.col("flipped"), F.lit(False))
    copies = whole + F.coalesce(((step <= F.col("last_step")) != flipped).cast("int"), F.lit(0))
    return rows.join(small_side(plan), F.col("_of").eqNullSafe(F.col("_source"))).select(
        "document", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def with_copies(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``copies``, how often the mix takes the document; columns of
    these names are replaced.

    A null source is a source of its own; null texts have size 0.  Equal rows
    get equal copies.  A source's words miss its target by less than half of
    the documents drawn at the threshold, usually far less than one document."""
    added = ("size", "source_size", "target", "copies")
    own = [F.col("document")[c].alias(c) for c in docs.columns if c not in added]
    return _planned(docs, text, source, key, weights, share, max_repeats).select(*own, *added)


def mixed(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """The rows of ``docs`` the mix takes, each as often as it takes it, with
    the columns of ``docs`` unchanged."""
    taken = _planned(docs, text, source, key, weights, share, max_repeats).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def mixed_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document and words the mix takes of it."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
