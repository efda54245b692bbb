"""Choice of the fraud model to serve, by cross-validation on the train split.

The train rows are dealt to folds by a hash of their values, so copies of a row
never stand on both sides.  Each fold is scored by models whose encoder, scaler
and classifier have seen only the other folds.  A fold's vectors are prepared
once for all candidates, which are then fitted side by side.  Large train splits are
first dealt to equal partitions, since each level of a tree waits for the largest.
"""

from __future__ import annotations

import math
import os
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import fraud, profile
from ledgerspark.session import new_work_dir, stored, use_utc

FOLDS = 5
TASK_ROWS = 500_000  # most rows of the train split in a partition
FEW_ROWS = 50_000  # so few are not dealt anew, which would take longer than it saves
AT_ONCE = 2  # candidates fitted at the same time; the driver holds the trees of each while they grow

# Model kinds with the MLlib parameters to compare.
CANDIDATES = (
    ("decision_tree", {"maxDepth": 5, "minInstancesPerNode": 20}),
    ("decision_tree", {"maxDepth": 8, "minInstancesPerNode": 50}),
    ("random_forest", {"maxDepth": 6, "numTrees": 50}),
    ("random_forest", {"maxDepth": 10, "numTrees": 50}),
    ("boosted_trees", {"maxDepth": 3, "maxIter": 20}),
    ("boosted_trees", {"maxDepth": 4, "maxIter": 10}),
)

SCORES = "model string, setting string, cv_auc double, test_auc double, chosen boolean"


def dealt_evenly(rows: DataFrame, few: int = FEW_ROWS) -> DataFrame:
    """The rows, stored in partitions of equal size, as many for each core.

    They are sorted within partitions, since forests draw their samples in row order."""
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    if count <= few:
        return rows
    partitions = cores * math.ceil(count / (cores * TASK_ROWS))
    return stored(rows.repartition(partitions).sortWithinPartitions(*rows.columns))


def with_fold(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``, 0 to ``folds - 1``, the same for equal rows."""
    return train.withColumn("fold", F.pmod(F.xxhash64(*train.columns), F.lit(folds)).cast("int"))


def area_under_roc(model: Transformer, vectors: DataFrame) -> float | None:
    """Area under the ROC curve; None if the rows are all of one class."""
    if vectors.select(fraud.LABEL).distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(labelCol=fraud.LABEL, rawPredictionCol="probability")
    return evaluator.evaluate(model.transform(vectors))


def cross_validate(train: DataFrame, candidates=CANDIDATES, folds: int = FOLDS) -> list[float | None]:
    """Mean area under the ROC curve of each candidate over the folds.

    Folds whose held-out rows are all of one class have no such area and do not
    count; a candidate without any area gets None."""
    dealt = with_fold(train, folds)
    areas: list[list[float]] = [[] for _ in candidates]
    for fold in range(folds):
        rest = dealt.where(F.col("fold") != fold)
        preparation = fraud.fit_preparation(rest)
        seen = fraud.labelled_vectors(preparation, rest).persist()
        held_out = fraud.labelled_vectors(preparation, dealt.where(F.col("fold") == fold)).persist()

        def score(candidate) -> float | None:
            kind, settings = candidate
            return area_under_roc(fraud.classifier(kind, **settings).fit(seen), held_out)

        with ThreadPool(AT_ONCE) as pool:
            for own, area in zip(areas, pool.map(inheritable_thread_target(train.sparkSession)(score), candidates)):
                own += [] if area is None else [area]
        seen.unpersist()
        held_out.unpersist()
    return [sum(own) / len(own) if own else None for own in areas]


def tune_fraud_model(train: DataFrame, test: DataFrame, folder: str, candidates=CANDIDATES) -> DataFrame:
    """Compare ``candidates`` on ``train``, refit the best on all of it and store
    it with its scaler in ``folder``/model and the scores in ``folder``/scores.

    The test rows only measure the chosen model.  Of equal candidates, the
    first is chosen."""
    spark = train.sparkSession
    train = dealt_evenly(train)
    means = cross_validate(train, candidates)
    best = max(range(len(candidates)), key=lambda i: -1.0 if means[i] is None else means[i])
    kind, settings = candidates[best]
    model = fraud.fit_fraud_model(train, kind, **settings)
    fraud.save_model(model, os.path.join(folder, "model"))
    test_area = area_under_roc(model.stages[-2], fraud.labelled_vectors(model, test))
    rows = [
        (kind, ", ".join(f"{k}={v}" for k, v in settings.items()), mean, test_area if i == best else None, i == best)
        for i, ((kind, settings), mean) in enumerate(zip(candidates, means))
    ]
    scores = os.path.join(folder, "scores")
    spark.createDataFrame(rows, SCORES).coalesce(1).write.parquet(scores)
    return spark.read.parquet(scores)


def tune_fraud_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Choose, refit and store the fraud model to serve; one row per candidate."""
    use_utc(spark)
    split = profile.stored_split(spark, root)
    return tune_fraud_model(fraud.train_rows(split), fraud.test_rows(split), new_work_dir(spark, "fraud-tuning"))
