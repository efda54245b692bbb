"""One review round: queue, decisions, captured changes and the rebuilt history."""

import datetime
import os

from pyspark.sql import functions as F

from ledgerspark.operators import curate, split
from ledgerspark.plans import review_cycle as R
from ledgerspark.plans.loan_history import LoanHistoryStore
from ledgerspark.plans.views import Warehouse


def test_round_applies_decisions_once(spark, sf001, tmp_path):
    wh = Warehouse(spark, sf001)
    store = LoanHistoryStore(spark, str(tmp_path / "history"))
    store.load_base(split.split_loan(curate.curate_loans(wh.t.loan_feed), keep_day=True))
    store.add_changes(wh.t.change_log)
    store.rebuild()
    pending = [r["loanID"] for r in store.history().where("changeID = 0 AND status IS NULL").orderBy("loanID").limit(3).collect()]
    assert len(pending) == 3
    a, b, c = pending
    t0 = datetime.datetime(2024, 3, 20, 9, 0)
    # Made-up reviewer decisions: one accept, one reject, and two for the
    # third loan where the later one wins; the last pending loan gets none.
    decisions = spark.createDataFrame(
        [(9001, a, "accept", t0), (9002, b, "reject", t0),
         (9003, c, "reject", t0), (9004, c, "accept", t0 + datetime.timedelta(hours=1))],
        "decisionID bigint, loanID bigint, value string, decidedAt timestamp_ntz",
    )
    queue = str(tmp_path / "queue")
    captured = R.review_round(spark, sf001, store, queue, decisions)
    assert captured.count() == 3
    status = {r["loanID"]: r["status"] for r in store.history().where(F.col("loanID").isin(a, b, c)).where("changeID = 0").collect()}
    assert status == {a: "accept", b: "reject", c: "accept"}
    queued = spark.read.parquet(queue)
    assert queued.where(F.col("loanID").isin(a, b, c)).count() == 3
    assert queued.where("score IS NULL").count() == 0
    again = R.review_round(spark, sf001, store, str(tmp_path / "queue2"), decisions)
    assert again.count() == 0
