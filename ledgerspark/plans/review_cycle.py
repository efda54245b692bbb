"""One loan review round, end to end.

1. the loans still awaiting a decision in the warehouse loan history are
   scored with the credit model and written to the review queue;
2. the reviewers' decisions are applied to the queued loans (last decision
   wins);
3. every queued loan whose row changed is captured as a loan ``UPDATE`` with
   its before and after images, numbered after the stored change ids and
   stamped with its decision time;
4. the captured changes are appended to the change store and the history is
   rebuilt for the landing days of the changed loans only.

Replaying the round adds nothing: the reviewed loans are no longer pending,
and the change store ignores ids it holds already.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import sequence
from ledgerspark.operators import changes, credit, split
from ledgerspark.plans.loan_history import LoanHistoryStore
from ledgerspark.plans.views import Warehouse
from ledgerspark.session import new_work_dir, use_utc
from ledgerspark.sources.tables import read_table

IMAGE_COLUMNS = ("loanID", "accountPayID", "loan", "reason", "job", "yoj", "createDate", "expire", "period",
                 "rate", "status", "bad", "paymentDate")


def captured_decisions(pending: DataFrame, decisions: DataFrame, first_id: int) -> DataFrame:
    """Change-log rows for the pending loans whose status a decision changes."""
    decided = changes.apply_loan_decisions(pending, decisions).select(*pending.columns)
    updates = changes.capture_updates(pending, decided, "loanID")
    when = decisions.groupBy("loanID").agg(F.max("decidedAt").alias("_decided_at"))
    numbered = sequence.number_rows(
        updates.join(when, "loanID"), ["loanID"], sequence.id_bucket("loanID"), "id", start=first_id
    )
    return numbered.select(
        "id",
        F.lit("loan").alias("table_name"),
        "operation",
        "old_data",
        "new_data",
        F.col("_decided_at").cast("timestamp").alias("changed_at"),
    )


def review_round(spark: SparkSession, root: str, store: LoanHistoryStore, queue_path: str,
                 decisions: DataFrame | None = None) -> DataFrame:
    """Run one round over the history in ``store`` with ``decisions`` (the
    landed reviewer decisions by default); returns the captured changes."""
    use_utc(spark)
    wh = Warehouse(spark, root)
    history = store.history()
    pending_rows = history.where((F.col("changeID") == 0) & F.col("status").isNull()).select(*IMAGE_COLUMNS)

    model = credit.fitted_default_model(spark, root)
    scores = credit.default_probability(
        model, credit.credit_features(pending_rows, wh.t.account_feed, wh.t.credit_history)
    ).select("loanID", credit.credit_score(F.col("p")).alias("score"))
    queue = pending_rows.select("loanID", "accountPayID", "loan", "period", "createDate").join(scores, "loanID", "left")
    queue.write.mode("overwrite").parquet(queue_path)

    queued = pending_rows.join(spark.read.parquet(queue_path).select("loanID"), "loanID", "left_semi")
    last_id = store.changes().agg(F.max("id")).first()[0] or 0
    if decisions is None:
        decisions = read_table(spark, root, "loan_decisions")
    captured = captured_decisions(queued, decisions, last_id + 1)
    fresh = store.add_changes(captured)
    store.rebuild(changes.daily_loan_changes(fresh).select("loanID"))
    return fresh


def loan_review_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the loan history from the landed loans and change log, run one
    review round, and return the review queue: each queued loan's score, its
    status after the round and the id of the change that set it (NULL while
    no decision has arrived)."""
    use_utc(spark)
    work = new_work_dir(spark, "review-cycle")
    wh = Warehouse(spark, root)
    store = LoanHistoryStore(spark, os.path.join(work, "loan-history"))
    store.load_base(split.split_loan(wh.curated_loans, keep_day=True))
    store.add_changes(wh.t.change_log)
    store.rebuild()
    queue_path = os.path.join(work, "queue")
    captured = review_round(spark, root, store, queue_path)
    reviewed = changes.daily_loan_changes(captured).select("loanID", F.col("id").alias("change_id"))
    now = store.history().where(F.col("changeID") == 0).select("loanID", "status")
    return (
        spark.read.parquet(queue_path)
        .join(now, "loanID", "left")
        .join(reviewed, "loanID", "left")
        .select("loanID", "accountPayID", "loan", "period", "createDate", "score", "status", "change_id")
    )
