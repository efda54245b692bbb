"""Feature drift against a plain version, and what cleaning loses, stated by hand."""

import collections
import datetime
import math

import pytest
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import curate, drift, feed_loss, split

FEATURES = ("amount", "surplus", "hour", "method", "type")


def _bin(feature, value, known):
    if value is None:
        return None
    if feature in drift.CATEGORIES:
        return value.strip().lower()
    bounds = [next(v for v in known if 10 * sum(x <= v for x in known) >= k * len(known)) for k in range(1, 10)]
    return sum(b < value for b in bounds)


def test_drift_equals_a_plain_version(spark):
    day = datetime.date
    training = [(float(i % 37), None if i % 5 == 0 else i * 1.5, i % 24, ["ATM ", "web", None][i % 3], "a") for i in range(83)]
    moved = [(day(2024, 1 + i % 2, 1), float(i % 50), i * 2.0, i % 7, ["atm", "Web", "new"][i % 3], None if i % 4 else "A ") for i in range(61)]
    numbers = "amount double, surplus double, hour int, method string, type string"
    got = drift.feature_drift(spark.createDataFrame(moved, "month date, " + numbers), spark.createDataFrame(training, numbers)).collect()
    assert len(got) == 2 * len(FEATURES)
    for r in got:
        i = FEATURES.index(r.feature)
        known = sorted(t[i] for t in training if t[i] is not None)
        own = collections.Counter(_bin(r.feature, m[i + 1], known) for m in moved if m[0] == r.month)
        old = collections.Counter(_bin(r.feature, t[i], known) for t in training)
        share = lambda counts, b: max(counts[b] / sum(counts.values()), 0.0001)
        want = sum((share(own, b) - share(old, b)) * math.log(share(own, b) / share(old, b)) for b in own.keys() | old.keys())
        assert r.transfers == sum(own.values()) and r.psi == pytest.approx(want)


def test_loss_of_a_made_up_feed(spark):
    d1, d2 = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)
    base = dict(accountPayID="a", expire="2025-01-01 00:00:00", period="12", rate=5.0, loan=10, yoj=3.0, dt=d1)
    rows = [
        {**base, "loanID": 1}, {**base, "loanID": 1}, {**base, "loanID": 1},  # one row and two copies
        {**base, "loanID": 2, "loan": -1},  # dropped
        {**base, "loanID": 3, "expire": "soon", "rate": 1e9},  # kept, with two unreadable values
        {**base, "loanID": 4, "expire": None, "rate": None},  # missing values aren't unreadable
        {**base, "loanID": 5, "yoj": None, "dt": d2}, {**base, "loanID": 5, "yoj": None, "dt": d2},  # a day that loses all
    ]
    names = schemas.LOAN_FEED.fieldNames()
    feed = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schemas.LOAN_FEED)
    typed = lambda df: [split.split_loan(curate.curate_loans(df), True)]
    got = feed_loss.feed_loss(feed, curate.valid_loans, {c: c for c in ("expire", "yoj", "rate")}, typed)
    assert sorted(map(tuple, got.collect())) == [(d1, 6, 2, 1, 3, 2), (d2, 2, 1, 1, 0, 0)]


def test_loss_report_adds_up(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        got = feed_loss.feed_loss_report_job(spark, f"{data_dir}/{folder}")
        assert got.select("feed").distinct().count() == 4
        assert got.where("landed != copies + dropped + curated OR least(copies, dropped, curated, unreadable) < 0").isEmpty()
        assert got.groupBy("feed", "dt").count().where(F.col("count") > 1).isEmpty()
