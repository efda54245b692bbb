"""The warehouse loan history, kept as three stores and one derived table.

* ``base``: loans as split from the feed, partitioned by landing day;
* ``index``: the landing day of each loan, partitioned by ranges of loan ids;
* ``changes``: the captured loan updates, partitioned by the landing day of the
  loan they change, so that base loans and their changes lie side by side;
* ``history``: base rows with changes applied plus overdue versions, keyed
  by ``(loanID, changeID)`` and partitioned like ``base``.

No job overwrites its own input: the history is rebuilt from the stores, and
only for the landing days that hold a loan touched by new changes.  Of base
loans and changes, a run reads those days alone, however long the history is.
Reloading an old day of loans therefore cannot erase later changes, and
replaying a change batch leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerspark import schemas
from ledgerspark.operators import changes as ch
from ledgerspark.plans.views import Warehouse
from ledgerspark.operators import curate, split
from ledgerspark.session import new_work_dir, stored, use_utc
from ledgerspark.sources import paths, zones


IDS_PER_RANGE = 1 << 16  # of the index


class LoanHistoryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.base_path = f"{root}/base"
        self.index_path = f"{root}/index"
        self.changes_path = f"{root}/changes"
        self.history_path = f"{root}/history"

    def base(self) -> DataFrame:
        fields = [f for f in schemas.WAREHOUSE["loan"].fields if f.name != "changeID"]
        return self.spark.read.schema(StructType([*fields, StructField("dt", DateType())])).parquet(self.base_path)

    def changes(self) -> DataFrame:
        """Captured loan updates with ``loan_day``, NULL if their loan had not landed."""
        fields = [*schemas.INPUTS["change_log"].fields, StructField("loan_day", DateType())]
        return self.spark.read.schema(StructType(fields)).parquet(self.changes_path)

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self.history_path)

    def load_base(self, loans_with_day: DataFrame, days: list[str] | None = None) -> None:
        """Replace the base loans of the landing days present in the input and
        empty those of ``days`` that are not."""
        zones.overwrite_days(loans_with_day, self.base_path, "loanID", days)
        landed = zones.on_days(self.base(), days).select("loanID", _id_range("loanID").alias("range"), "dt").distinct()
        (
            landed.hint("rebalance", "range", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("range", "dt").parquet(self.index_path)
        )

    def landing_days(self, loans: DataFrame) -> DataFrame:
        """``loans`` (a stored table with ``loanID``) with the landing day ``loan_day``
        of each (NULL if unknown); reads the index ranges of their ids only."""
        ranges = [r[0] for r in loans.select(_id_range("loanID")).distinct().collect()]
        index = self.spark.read.schema("loanID bigint, range bigint, dt date").parquet(self.index_path).where(F.col("range").isin(ranges))
        days = index.groupBy("loanID").agg(F.max("dt").alias("loan_day"))
        return loans.join(days, "loanID", "left")

    def add_changes(self, change_log: DataFrame) -> DataFrame:
        """Append captured loan updates not stored yet; returns the new ones."""
        updates = change_log.where("table_name = 'loan' AND operation = 'UPDATE'").dropDuplicates(["id"])
        loan_id = F.get_json_object("new_data", "$.loanid").try_cast("bigint")
        batch = self.landing_days(stored(updates.withColumn("loanID", loan_id))).drop("loanID")
        if paths.exists(self.spark, self.changes_path):
            batch = stored(batch)
            known = self.changes().where(_one_of("loan_day", batch.select("loan_day").distinct()))
            batch = batch.join(known.select("id"), "id", "left_anti")
        staged = new_work_dir(self.spark, "change-batch")
        batch.write.parquet(staged)
        fresh = self.spark.read.parquet(staged)
        fresh.hint("rebalance", "loan_day").write.mode("append").partitionBy("loan_day").parquet(self.changes_path)
        return fresh.drop("loan_day")

    def rebuild(self, touched_loans: DataFrame | None = None, days: list[str] | None = None) -> list[str] | None:
        """Recompute the history of the landing days that hold ``touched_loans``
        and of ``days`` (of all days if neither is given); returns those days."""
        base, changes = self.base(), self.changes()
        if touched_loans is not None:
            held = self.landing_days(stored(touched_loans.select("loanID").distinct())).select("loan_day").distinct().collect()
            days = sorted({str(r["loan_day"]) for r in held if r["loan_day"]} | {str(d) for d in days or ()})
            base = zones.on_days(base, days)
            # Changes may have come before their loan.
            changes = changes.where(F.col("loan_day").isNull() | F.col("loan_day").isin([F.lit(d).cast("date") for d in days]))
        decoded = ch.daily_loan_changes(changes.drop("loan_day"))
        day_of = base.select("loanID", "dt")
        history = ch.loan_history(base.drop("dt"), decoded).join(day_of, "loanID")
        zones.overwrite_days(history, self.history_path, "loanID", days)
        return days


def _id_range(loan: str) -> Column:
    return F.floor(F.col(loan) / IDS_PER_RANGE)


def _one_of(column: str, values: DataFrame) -> Column:
    """A filter on the (few) ``values``, NULL included, that prunes partitions."""
    held = [r[0] for r in values.collect()]
    return F.col(column).isin([v for v in held if v is not None]) | (F.col(column).isNull() & F.lit(None in held))


def apply_change_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Load base loans and the whole change log into separate stores, build
    the loan history, then replay the same log (which rewrites nothing new)."""
    use_utc(spark)
    w = Warehouse(spark, root)
    store = LoanHistoryStore(spark, new_work_dir(spark, "loan-history"))
    store.load_base(split.split_loan(curate.curate_loans(w.t.loan_feed), keep_day=True))
    store.add_changes(w.t.change_log)
    store.rebuild()
    replayed = store.add_changes(w.t.change_log)
    new_loan_ids = ch.daily_loan_changes(replayed).select("loanID")
    store.rebuild(new_loan_ids)
    return store.history().select("loanID", "changeID", "accountPayID", "status", "bad", "paymentDate", "expire")
