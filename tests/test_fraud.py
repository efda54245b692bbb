"""Fraud features, classifiers, evaluation and scoring."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import fraud, profile


@pytest.fixture(scope="module")
def split_df(spark, sf001):
    return profile.stored_split(spark, sf001)


@pytest.fixture(scope="module")
def tree(split_df):
    return fraud.fit_fraud_model(fraud.train_rows(split_df), "decision_tree")


def _brute_report(rows):
    """Per-class metrics computed the long way from (label, prediction) pairs."""
    out = {}
    n = len(rows)
    for cls in (0, 1):
        tp = sum(1 for y, p in rows if y == cls and p == cls)
        fp = sum(1 for y, p in rows if y != cls and p == cls)
        fn = sum(1 for y, p in rows if y == cls and p != cls)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        out[str(cls)] = (prec, rec, f1, tp + fn)
    acc = sum(1 for y, p in rows if y == p) / n
    out["accuracy"] = (None, None, acc, n)
    out["macro avg"] = tuple((out["0"][i] + out["1"][i]) / 2 for i in range(3)) + (n,)
    out["weighted avg"] = tuple((out["0"][i] * out["0"][3] + out["1"][i] * out["1"][3]) / n for i in range(3)) + (n,)
    return out


def test_classification_report_matches_brute_force(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (1, 0), (1, 1), (0, 0), (0, 0)]
    df = spark.createDataFrame(pairs, "isFraud int, prediction int")
    got = {r["class"]: r for r in fraud.classification_report(df).collect()}
    want = _brute_report(pairs)
    assert set(got) == set(want)
    for cls, (p, r, f, s) in want.items():
        g = got[cls]
        assert g["support"] == s
        assert g["f1"] == pytest.approx(f)
        if p is None:
            assert g["precision"] is None and g["recall"] is None
        else:
            assert g["precision"] == pytest.approx(p) and g["recall"] == pytest.approx(r)


def test_report_with_an_empty_class_gives_zeros(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "isFraud int, prediction int")
    got = {r["class"]: r for r in fraud.classification_report(df).collect()}
    assert got["1"]["precision"] == 0.0 and got["1"]["support"] == 0
    cm = fraud.confusion_matrix(df).collect()
    assert len(cm) == 4 and sum(r["count"] for r in cm) == 2
    assert sum(r["share"] for r in cm) == pytest.approx(1.0)


def test_confusion_matrix_of_the_rule_baseline(spark, sf001, split_df):
    got = {(r["label"], r["prediction"]): r["count"] for r in fraud.confusion_matrix_job(spark, sf001).collect()}
    test = split_df.where("split = 'test'").toPandas()
    rule = (test["amount"].fillna(0) > 20_000_000) | (test["hour"] < 5)
    for (y, p), c in got.items():
        assert c == int(((test["isFraud"] == y) & (rule.astype(int) == p)).sum())


def test_tree_predicts_every_test_row_and_nulls_stay_null(split_df, tree):
    test = fraud.test_rows(split_df)
    out = fraud.predict(tree, test).toPandas()
    assert len(out) == test.count()
    missing = out[out["amount"].isna()]
    assert missing["prediction"].isna().all()
    assert out.loc[out["amount"].notna(), "prediction"].isin([0, 1]).all()


def test_scaler_uses_train_statistics_only(split_df, tree):
    train = fraud.train_rows(split_df).where("amount IS NOT NULL").toPandas()
    scale_sql = tree.stages[1].getStatement()
    mean = train["amount"].mean()
    assert repr(float(mean))[:8] in scale_sql
    assert "`z:amount`" in scale_sql


def test_model_roundtrip_predicts_identically(spark, sf001):
    out = fraud.model_roundtrip_job(spark, sf001).toPandas()
    assert len(out) > 0
    same = (out["prediction_before"] == out["prediction_after"]) | (
        out["prediction_before"].isna() & out["prediction_after"].isna()
    )
    assert same.all()


def test_fraud_features_layout(spark):
    # Made-up transfers: odd spellings of methods, an unknown purpose and NULLs.
    rows = [
        (1, 100.0, 5.0, datetime.datetime(2024, 3, 9, 4, 7), "  atm CARD\t", 9),
        (2, 200.0, 6.0, datetime.datetime(2023, 12, 31, 23, 59), "Cash", 8),
        (3, None, 7.0, datetime.datetime(2024, 1, 1, 0, 0), None, None),
    ]
    df = spark.createDataFrame(
        rows, "transID bigint, amount double, surplus double, createDate timestamp_ntz, method string, typeID int"
    )
    got = {r["transID"]: r["features"] for r in fraud.fraud_features(df).collect()}
    assert all(len(v) == fraud.FEATURE_COUNT for v in got.values())
    assert got[1][:7] == [100.0, 5.0, 2024.0, 3.0, 9.0, 4.0, 7.0]
    assert got[1][7:11] == [1.0, 0.0, 0.0, 0.0]
    assert got[1][11] == 1.0 and sum(got[1][11:]) == 1.0
    assert sum(got[2][7:11]) == 0.0 and got[2][20] == 1.0
    assert got[3][0] is None and sum(got[3][7:]) == 0.0


def test_scoring_by_feature_name_matches_the_raw_pipeline(spark, sf001, split_df, tree):
    """Scoring from the 21-value vector gives the tree's own prediction for
    rows that carry only methods and purposes the vector knows."""
    names = fraud.purpose_names(fraud.Warehouse(spark, sf001).purposes)
    by_name = {v: k for k, v in names.items()}
    test = fraud.test_rows(split_df).where(F.col("method").isin(*fraud.METHODS))
    test = test.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    type_id = F.create_map(*[x for n, i in by_name.items() for x in (F.lit(n), F.lit(i))])[F.col("type")]
    # The training rows carry date parts, some of impossible dates, so the
    # numeric entries are taken as they are and only the indicators built.
    vector = fraud.fraud_feature_values(
        F.col("amount"), F.col("surplus"), F.lit(None).cast("timestamp_ntz"), F.col("method"), type_id
    )
    numbers = F.array(*[F.col(c).cast("double") for c in fraud.NUMBERS])
    feats = test.select("_id", F.concat(numbers, F.slice(vector, 8, 14)).alias("features"))
    scored = fraud.score_features(tree, feats, names).withColumnRenamed("prediction", "by_name")
    direct = fraud.predict(tree, test).select("_id", "prediction")
    both = direct.join(scored, "_id").toPandas()
    assert len(both) == test.count()
    pd.testing.assert_series_equal(
        both["prediction"].astype("float"), both["by_name"].astype("float"), check_names=False
    )
