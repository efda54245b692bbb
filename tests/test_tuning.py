"""Choice of the fraud model by cross-validation."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import fraud, tuning

CANDIDATES = (("decision_tree", {"maxDepth": 1}), ("decision_tree", {"maxDepth": 4}), ("boosted_trees", {"maxIter": 2, "maxDepth": 2}))


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up transfers: fraud is a large amount at night, with some exceptions; every tenth amount is missing."""
    n = F.col("id")
    amount = F.when(n % 10 != 3, (n * 7919 % 1000).cast("double"))
    hour = (n * 31 % 24).cast("int")
    fraudulent = (F.coalesce(amount, F.lit(0.0)) > 400) & (hour < 12)
    return spark.range(600).select(
        amount.alias("amount"), (n * 13 % 97).cast("double").alias("surplus"), F.lit(2024).alias("year"),
        (n % 12 + 1).cast("int").alias("month"), (n % 28 + 1).cast("int").alias("day"), hour.alias("hour"),
        (n % 60).cast("int").alias("minute"), F.when(n % 2 == 0, "ATM Card").alias("method"), F.lit("gift").alias("type"),
        (fraudulent != (n % 17 == 0)).cast("int").alias("isFraud"),
    ).checkpoint()


def _area(pairs):
    """Share of (fraud, clear) pairs that the scores put in order, ties counting half."""
    high, low = [s for y, s in pairs if y == 1], [s for y, s in pairs if y == 0]
    return sum((a > b) + (a == b) / 2 for a in high for b in low) / (len(high) * len(low))


def test_folds_hold_every_row_once_and_keep_copies_together(rows):
    dealt = tuning.with_fold(rows.unionAll(rows))
    assert dealt.count() == 1200
    assert {r["fold"] for r in dealt.select("fold").distinct().collect()} == set(range(5))
    assert dealt.groupBy(*rows.columns).agg(F.countDistinct("fold").alias("n")).where("n > 1").isEmpty()


def test_large_splits_are_dealt_to_equal_partitions(spark, rows):
    uneven = rows.coalesce(1)
    got = tuning.dealt_evenly(uneven, few=100)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= len(sizes)
    assert got.exceptAll(rows).isEmpty() and got.count() == rows.count()
    assert got.collect() == tuning.dealt_evenly(uneven, few=100).collect()
    assert tuning.dealt_evenly(uneven) is uneven


def test_forests_remember_nodes_and_stay_the_same(rows):
    vectors = fraud.labelled_vectors(fraud.fit_preparation(rows), rows).persist()
    forest = fraud.classifier("random_forest", numTrees=5, maxDepth=6)
    assert forest.getCacheNodeIds()
    trees = [[t.toDebugString.split("\n", 1)[1] for t in f.fit(vectors).trees] for f in (forest, forest.copy().setCacheNodeIds(False))]
    vectors.unpersist()
    assert trees[0] == trees[1]


def test_areas_match_models_fitted_fold_by_fold(rows):
    got = tuning.cross_validate(rows, CANDIDATES[1:2], folds=3)
    dealt, areas = tuning.with_fold(rows, 3), []
    for fold in range(3):
        model = fraud.fit_fraud_model(dealt.where(F.col("fold") != fold).drop("fold"), "decision_tree", maxDepth=4)
        held_out = dealt.where((F.col("fold") == fold) & F.col("amount").isNotNull())
        areas.append(_area([(r["isFraud"], r["probability"][1]) for r in model.transform(held_out).collect()]))
    assert got == [pytest.approx(sum(areas) / 3)]


def test_best_candidate_is_refitted_and_stored(spark, rows, tmp_path):
    parts = rows.withColumn("part", F.pmod(F.xxhash64("amount", "hour", "minute"), F.lit(4)))
    train, test = parts.where("part > 0").drop("part"), parts.where("part = 0").drop("part")
    got = tuning.tune_fraud_model(train, test, str(tmp_path / "run"), CANDIDATES).collect()
    assert len({(r["model"], r["setting"]) for r in got}) == 3
    best = [r for r in got if r["chosen"]]
    assert len(best) == 1 and best[0]["cv_auc"] == max(r["cv_auc"] for r in got)
    assert best[0]["setting"] != "maxDepth=1" and best[0]["cv_auc"] > 0.8
    assert all((r["test_auc"] is not None) == r["chosen"] for r in got)
    model = fraud.load_model(os.path.join(tmp_path, "run", "model"))
    scored = [(r["isFraud"], r["probability"][1]) for r in model.transform(test.where("amount IS NOT NULL")).collect()]
    assert _area(scored) == pytest.approx(best[0]["test_auc"])


def test_rows_of_one_class_have_no_area(rows):
    model = fraud.fit_fraud_model(rows, "decision_tree")
    assert tuning.area_under_roc(model.stages[-2], fraud.labelled_vectors(model, rows.where("isFraud = 0"))) is None
