"""Fraud classifiers: feature vectors, fitting, evaluation and scoring.

A fitted fraud model is one MLlib ``PipelineModel``, saved and loaded as a
single artefact, so the scaler can never drift away from the classifier:

======= =============== =========================================================
stage   kind            what it does
======= =============== =========================================================
index   StringIndexer   ``method``/``type`` to the training value's number
scale   SQLTransformer  numbers as ``(x - train mean) / train population deviation``
encode  OneHotEncoder   one indicator per training value, all zeros for others
join    VectorAssembler the indicators in one vector
even    StandardScaler  the indicators scaled by their train statistics
vector  VectorAssembler numbers, then indicators
model   tree ensemble   decision tree, random forest or gradient-boosted trees
finish  SQLTransformer  integer ``prediction``; NULL when a number is NULL
======= =============== =========================================================

Fitting and scoring stay distributed in MLlib, for any number of methods and
purposes.

Stored transfers and stream messages are scored from their 21-value feature
vector (``fraud_features``).  Its indicators are turned back into the method
and purpose they stand for, so a model trained on any set of them applies.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import text
from ledgerspark.operators import profile
from ledgerspark.plans.views import Warehouse
from ledgerspark.session import new_work_dir, use_utc

NUMBERS = ("amount", "surplus", "year", "month", "day", "hour", "minute")
CATEGORICAL = ("method", "type")
LABEL = "isFraud"
TRAINING_COLUMNS = NUMBERS + ("method", "type", LABEL)

# Payment methods of the feature vector, in vector order.
METHODS = ("ATM Card", "Credit Card", "Debit Card", "Wire Transfer")
# Purpose typeIDs of the feature vector, in vector order (their names sorted:
# du lịch, mua cổ phiếu, mua nhà, mua sắm, thanh toán hóa đơn, thanh toán học
# phí, thanh toán lương, trả nợ, từ thiện, đóng bảo hiểm).
PURPOSE_IDS = (9, 6, 2, 1, 3, 4, 5, 10, 7, 8)
FEATURE_COUNT = len(NUMBERS) + len(METHODS) + len(PURPOSE_IDS)

MODEL_KINDS = ("decision_tree", "random_forest", "boosted_trees")


def classifier(kind: str, seed: int = 0, **settings):
    """An unfitted classifier; ``settings`` replace its MLlib parameters."""
    common = dict(featuresCol="_vector", labelCol=LABEL, predictionCol="_raw_prediction", maxBins=64, seed=seed)
    if kind == "decision_tree":
        return DecisionTreeClassifier(**common | dict(impurity="gini", maxDepth=5, minInstancesPerNode=5) | settings)
    if kind == "random_forest":
        # Remembering each row's node in every tree saves walking down all trees again for each level.
        return RandomForestClassifier(**common | dict(impurity="gini", numTrees=100, maxDepth=10, cacheNodeIds=True) | settings)
    if kind == "boosted_trees":
        return GBTClassifier(**common | dict(lossType="logistic", maxIter=100, maxDepth=6, stepSize=0.3) | settings)
    raise ValueError(f"unknown model kind {kind!r}")


# SQL text for the fitted transformers.


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double(value: float) -> str:
    return f"CAST({_string(repr(float(value)))} AS DOUBLE)"


def indicator_name(column: str, value: str) -> str:
    return f"{column}={value}"


def _scaler(inputs: list[str], stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    parts = []
    for name in inputs:
        mean, scale = stats[name]
        parts.append(f"({_ident(name)} - {_double(mean)}) / {_double(scale)} AS {_ident('z:' + name)}")
    complete = " AND ".join(f"{_ident(n)} IS NOT NULL" for n in inputs)
    select = ", ".join(["*"] + parts + [f"({complete}) AS _complete"])
    return SQLTransformer(statement=f"SELECT {select} FROM __THIS__")


FINISH_SQL = "SELECT *, CASE WHEN _complete THEN CAST(_raw_prediction AS INT) END AS prediction FROM __THIS__"


def _train_stats(encoded: DataFrame, inputs: list[str]) -> dict[str, tuple[float, float]]:
    """Train mean and population deviation of each input (scale 1 when constant)."""
    aggs = []
    for i, name in enumerate(inputs):
        c = F.col(_ident(name)).cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = encoded.agg(*aggs).first()
    stats = {}
    for i, name in enumerate(inputs):
        mean = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
        sd = row[f"s{i}"]
        stats[name] = (mean, sd if sd else 1.0)
    return stats


def model_inputs(model: PipelineModel) -> list[str]:
    """Names of a fitted model's inputs, in vector order."""
    values = zip(CATEGORICAL, model.stages[0].labelsArray)
    return [*NUMBERS, *(indicator_name(c, v) for c, own in values for v in own)]


def _complete(rows: DataFrame) -> DataFrame:
    return rows.where(" AND ".join(f"{c} IS NOT NULL" for c in NUMBERS))


def fit_preparation(train: DataFrame) -> PipelineModel:
    """The stages up to ``vector``, fitted on the training rows only.

    Rows with a NULL numeric input are left out of the statistics; an unseen or
    NULL category encodes as all zeros."""
    complete = _complete(train)
    numbers = list(NUMBERS)
    indexed, flags = [f"_index_{c}" for c in CATEGORICAL], [f"_flags_{c}" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        _scaler(numbers, _train_stats(complete, numbers)),
        OneHotEncoder(inputCols=indexed, outputCols=flags),  # drops the last index, that of unknown values
        VectorAssembler(inputCols=flags, outputCol="_flags"),
        StandardScaler(inputCol="_flags", outputCol="_indicators", withMean=True),
        VectorAssembler(inputCols=["z:" + n for n in numbers] + ["_indicators"], outputCol="_vector", handleInvalid="keep"),
    ]).fit(complete)


def labelled_vectors(preparation: PipelineModel, rows: DataFrame) -> DataFrame:
    """Label and vector of the rows without a NULL numeric input, as classifiers take them."""
    return preparation.transform(_complete(rows)).select(F.col(LABEL).cast("double").alias(LABEL), "_vector")


def fit_on_vectors(preparation: PipelineModel, vectors: DataFrame, kind: str, seed: int = 0, **settings) -> PipelineModel:
    """The whole model: a classifier fitted on ``labelled_vectors``, behind their preparation."""
    fitted = classifier(kind, seed, **settings).fit(vectors)
    return PipelineModel([*preparation.stages, fitted, SQLTransformer(statement=FINISH_SQL)])


def fit_fraud_model(train: DataFrame, kind: str = "decision_tree", seed: int = 0, **settings) -> PipelineModel:
    """Fit encoder, scaler and classifier on the training rows only, leaving
    out rows with a NULL numeric input."""
    preparation = fit_preparation(train)
    return fit_on_vectors(preparation, labelled_vectors(preparation, train), kind, seed, **settings)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with an integer ``prediction`` (NULL where an input is NULL)."""
    return model.transform(df).select(*df.columns, "prediction")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# The 21-value feature vector of stored or streamed transfers.


def fraud_feature_values(amount: Column, surplus: Column, created: Column, method: Column, type_id: Column) -> Column:
    """amount, surplus, five date parts, four method and ten purpose indicators.

    The method is compared ignoring case and outer blanks; an unknown or NULL
    method or purpose sets no indicator of its group."""
    m = F.lower(text.strip(method))
    values = [
        amount.cast("double"),
        surplus.cast("double"),
        F.year(created),
        F.month(created),
        F.dayofmonth(created),
        F.hour(created),
        F.minute(created),
    ]
    values += [F.when(m == name.lower(), 1.0).otherwise(0.0) for name in METHODS]
    values += [F.when(type_id == t, 1.0).otherwise(0.0) for t in PURPOSE_IDS]
    return F.array(*[v.cast("double") for v in values])


def fraud_features(transfers: DataFrame) -> DataFrame:
    """``(transID, features)`` for warehouse transfers (``typeID`` encoded)."""
    return transfers.select(
        "transID",
        fraud_feature_values(
            F.col("amount"), F.col("surplus"), F.col("createDate"), F.col("method"), F.col("typeID")
        ).alias("features"),
    )


def purpose_names(purposes: DataFrame) -> dict[int, str]:
    """typeID to purpose name of the purposes in the feature vector."""
    rows = purposes.where(F.col("typeID").isin(*PURPOSE_IDS)).select("typeID", "name").collect()
    return {r["typeID"]: r["name"] for r in rows}


def score_features(model: PipelineModel, features: DataFrame, names_by_id: dict[int, str]) -> DataFrame:
    """Score ``(key..., features)`` rows by the numbers of their vector and the
    method and purpose its indicators stand for.  Adds ``prediction``."""

    def named(values: list[str], start: int) -> Column:
        at = F.array_position(F.slice("features", start + 1, len(values)), F.lit(1.0))
        return F.when(at > 0, F.array(*map(F.lit, values))[at.cast("int") - 1])

    purposes = [names_by_id.get(t, f"typeID {t}") for t in PURPOSE_IDS]
    inputs = {n: F.col("features")[i] for i, n in enumerate(NUMBERS)}
    inputs |= {"method": named(list(METHODS), len(NUMBERS)), "type": named(purposes, len(NUMBERS) + len(METHODS))}
    keys = [c for c in features.columns if c != "features"]
    # Key columns that share a name with a model input are carried aside.
    carried = {k: (f"_key:{k}" if k in inputs else k) for k in keys}
    prepared = features.select(*[F.col(k).alias(carried[k]) for k in keys], *(c.alias(n) for n, c in inputs.items()))
    out = model.transform(prepared)
    return out.select(*[F.col(f"`{carried[k]}`").alias(k) for k in keys], "prediction")


# Evaluation.


def outcome_counts(predicted: DataFrame, label: str = LABEL) -> DataFrame:
    """All four ``(label, prediction)`` cells with their counts (0 if none)."""
    cells = predicted.sparkSession.createDataFrame(
        [(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int"
    )
    counts = (
        predicted.where(F.col("prediction").isNotNull())
        .groupBy(F.col(label).cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return cells.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def _cells(cells: DataFrame) -> DataFrame:
    """One row: tp, fp, fn, tn and n from the four outcome cells."""

    def cell(a: int, b: int) -> Column:
        return F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("count")).otherwise(0))

    return cells.agg(
        cell(1, 1).alias("tp"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(0, 0).alias("tn")
    ).withColumn("n", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))


def binary_metrics(predicted: DataFrame, label: str = LABEL) -> DataFrame:
    """accuracy over rows with a prediction; precision, recall, f1 of class 1."""
    c = _cells(outcome_counts(predicted, label))
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def confusion_matrix(predicted: DataFrame, label: str = LABEL) -> DataFrame:
    """The four cells with their share of all rows that have a prediction."""
    cells = outcome_counts(predicted, label)
    total = F.sum("count").over(Window.partitionBy())  # over the four cells only
    return cells.select("label", "prediction", "count", _ratio(F.col("count"), total).alias("share"))


def classification_report(predicted: DataFrame, label: str = LABEL) -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted
    averages, and accuracy, from the four outcome cells."""
    c = _cells(outcome_counts(predicted, label))
    p1 = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r1 = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0 = _ratio(F.col("tn"), F.col("tn") + F.col("fn"))
    r0 = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.alias("s0"), s1.alias("s1"), F.col("n"), F.col("tp"), F.col("tn"),
    ).withColumns({"f0": _f1(F.col("p0"), F.col("r0")), "f1": _f1(F.col("p1"), F.col("r1"))})

    def weighted(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(cls: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(cls).alias("class"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), _ratio(F.col("tp") + F.col("tn"), F.col("n")), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("n")),
    )
    return m.select(F.inline(rows)).select(
        "class", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def stand_in_prediction(df: DataFrame) -> DataFrame:
    """The rule used as a baseline classifier: fraud when the amount is above
    20,000,000 or the hour is before 5 (a NULL amount is not above)."""
    rule = F.coalesce(F.col("amount") > 20_000_000, F.lit(False)) | (F.col("hour") < 5)
    return df.withColumn("prediction", F.when(rule, 1).otherwise(0))


# Jobs.


def test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == "test").select(*TRAINING_COLUMNS)


def train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == "train").select(*TRAINING_COLUMNS)


def _fit_and_predict(spark: SparkSession, root: str, kind: str) -> DataFrame:
    split_df = profile.stored_split(spark, root)
    model = fit_fraud_model(train_rows(split_df), kind)
    return predict(model, test_rows(split_df))


def train_decision_tree_job(spark: SparkSession, root: str) -> DataFrame:
    """The served fraud model: one Gini classification tree, test predictions."""
    return _fit_and_predict(spark, root, "decision_tree")


def train_random_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """A random forest of 100 Gini trees, test predictions."""
    return _fit_and_predict(spark, root, "random_forest")


def train_boosted_trees_job(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 6, rate 0.3), test predictions."""
    return _fit_and_predict(spark, root, "boosted_trees")


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """The four outcomes of the rule baseline on the test split."""
    test = profile.fraud_split(spark, root).where(F.col("split") == "test")
    return confusion_matrix(stand_in_prediction(test))


def classification_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-class metrics of the rule baseline on the test split."""
    test = profile.fraud_split(spark, root).where(F.col("split") == "test")
    return classification_report(stand_in_prediction(test))


def model_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted scaler and tree as one artefact, load it back in a new
    session, and predict the test split with both."""
    split_df = profile.stored_split(spark, root)
    model = fit_fraud_model(train_rows(split_df), "decision_tree")
    path = os.path.join(new_work_dir(spark, "fraud-model"), "model")
    save_model(model, path)
    before = model.transform(test_rows(split_df)).select(*TRAINING_COLUMNS, F.col("prediction").alias("prediction_before"))
    before.write.parquet(f"{path}-predictions")
    other = spark.newSession()
    use_utc(other)
    loaded = PipelineModel.read().session(other).load(path)
    after = loaded.transform(other.read.parquet(f"{path}-predictions")).select(
        "amount", "method", LABEL, "prediction_before", F.col("prediction").alias("prediction_after")
    )
    return after


def served_model(spark: SparkSession, root: str) -> PipelineModel:
    """The served fraud model: the decision tree fitted on the training split."""
    return fit_fraud_model(train_rows(profile.stored_split(spark, root)), "decision_tree")


def fraud_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The 21-value feature vector of every stored transfer."""
    return fraud_features(Warehouse(spark, root).moneytransaction)


def batch_fraud_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Label every stored transfer 0 or 1 with the served tree."""
    use_utc(spark)
    model = served_model(spark, root)
    wh = Warehouse(spark, root)
    scored = score_features(model, fraud_features(wh.moneytransaction), purpose_names(wh.purposes))
    return scored.select("transID", "prediction")


def train_fraud_models_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole fraud training run: write the profiles, fit the three
    candidates on train, score train and test, and store the served tree."""
    use_utc(spark)
    work = new_work_dir(spark, "fraud-training")
    split_df = profile.stored_split(spark, root)
    profiles = {
        "numeric_summary": profile.numeric_summary(split_df),
        "category_counts": profile.category_counts(split_df),
        "approx_quartiles": profile.approx_quartiles(split_df),
        "histograms": profile.histograms(split_df),
        "density_curves": profile.density_curves(split_df),
        "column_skewness": profile.column_skewness(split_df),
        "correlation_matrix": profile.correlation_matrix(split_df),
        "fraud_rate_crosstabs": profile.fraud_rate_crosstabs(split_df),
        "duplicate_check": profile.duplicate_check(split_df),
        "null_counts": profile.null_counts(split_df),
    }
    for name, table in profiles.items():
        table.coalesce(1).write.parquet(os.path.join(work, "profiles", name))
    train, test = train_rows(split_df), test_rows(split_df)
    preparation = fit_preparation(train)
    vectors = labelled_vectors(preparation, train).persist()
    results = []
    for kind in MODEL_KINDS:
        model = fit_on_vectors(preparation, vectors, kind)
        if kind == "decision_tree":
            save_model(model, os.path.join(work, "served_model"))
        for split_name, rows in (("train", train), ("test", test)):
            m = binary_metrics(predict(model, rows)).first()
            results.append((kind, split_name, m["accuracy"], m["precision"], m["recall"], m["f1"]))
    vectors.unpersist()
    return spark.createDataFrame(
        results, "model string, split string, accuracy double, precision double, recall double, f1 double"
    )


# Reference statement (DuckDB, over views named after the landed tables).
def _fraud_features_sql() -> str:
    from ledgerspark.operators import warehouse_sql as W

    method = f"lower({W._strip('method')})"
    parts = ["CAST(amount AS DOUBLE)", "CAST(surplus AS DOUBLE)"]
    parts += [f"{fn}(createDate)" for fn in ("year", "month", "day", "hour", "minute")]
    parts += [f"CASE WHEN {method} = '{m.lower()}' THEN 1.0 ELSE 0.0 END" for m in METHODS]
    parts += [f"CASE WHEN typeID = {t} THEN 1.0 ELSE 0.0 END" for t in PURPOSE_IDS]
    return W.with_tables(W.CURATED_TRANSACTIONS, W.SPLIT_MONEYTRANSACTION) + f"""
SELECT transID, [{", ".join(parts)}]::DOUBLE[] AS features
FROM w_moneytransaction
"""


FRAUD_FEATURES_SQL = _fraud_features_sql()
