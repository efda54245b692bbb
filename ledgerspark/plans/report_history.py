"""Day reports for many days at once, kept per report and day.

A report is one SQL statement over the warehouse tables that takes the wanted days as
the array ``:days`` and returns its rows with their ``day``.  The same statement thus
serves a single day, a few days with late transfers or the whole past, in one pass
over the transfers instead of one per day.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.plans.daily_batch import ReportFailed, temporary_views
from ledgerspark.plans.views import Warehouse
from ledgerspark.session import new_work_dir, stored
from ledgerspark.sources import zones

ROWS = "name string, transaction_count bigint, profit decimal(17,2), report string, dt date"

DAY_REPORTS = [
    ("top_transfer_purposes", """
        SELECT day, name, transaction_count FROM (
          SELECT day, name, transaction_count, row_number() OVER (PARTITION BY day ORDER BY transaction_count DESC, name) AS place
          FROM (
            SELECT to_date(m.createDate) AS day, p.name, count(*) AS transaction_count
            FROM moneytransaction m JOIN payment_type p ON m.typeID = p.typeID
            WHERE array_contains(:days, to_date(m.createDate))
            GROUP BY to_date(m.createDate), p.name
          )
        ) WHERE place <= 3"""),
    ("bank_daily_activity", """
        WITH senders AS (
          SELECT to_date(createDate) AS day, fromBankAccount, count(*) AS n, sum(fees) AS fees
          FROM moneytransaction WHERE array_contains(:days, to_date(createDate))
          GROUP BY to_date(createDate), fromBankAccount
        )
        SELECT s.day, b.aliasName AS name, sum(s.n) AS transaction_count, sum(s.fees) AS profit
        FROM senders s JOIN accountpayment a ON s.fromBankAccount = a.accountPayID JOIN bank b ON a.bankID = b.bankID
        GROUP BY s.day, b.aliasName"""),
]


def run_day_reports(spark: SparkSession, views: dict[str, DataFrame], reports: Sequence[tuple[str, str]],
                    days: Sequence[datetime.date], path: str) -> None:
    """Run ``(name, sql)`` reports in order for ``days`` and replace these days' rows
    at ``path``, also by none; other days stay.

    A report returns ``day``, ``name`` and, where it has them, ``transaction_count``
    and ``profit``.  The first one that fails stops the run with
    :class:`ReportFailed`, and its stored rows stay as they were."""
    done: list[tuple[str, DataFrame]] = []
    with temporary_views(spark, views):
        for report, sql in reports:
            try:
                found = spark.sql(sql, args={"days": list(days)})
                optional = {c: F.col(c) if c in found.columns else F.lit(None) for c in ("transaction_count", "profit")}
                rows = found.where(F.col("day").isin(list(days))).select(
                    "name", optional["transaction_count"].cast("bigint").alias("transaction_count"),
                    optional["profit"].cast("decimal(17,2)").alias("profit"), F.col("day").alias("dt"),
                )
                zones.overwrite_days(rows.hint("rebalance", "dt"), f"{path}/report={report}", days=[str(d) for d in days])
            except Exception as e:
                raise ReportFailed(report, e, done) from e
            done.append((report, read_report_history(spark, path).where(F.col("report") == report)))


def read_report_history(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(ROWS).parquet(path)
    return rows.select(F.col("dt").alias("day"), "report", "name", "transaction_count", "profit")


def report_days(wh: Warehouse, path: str, days: Sequence[datetime.date] | None = None,
                reports: Sequence[tuple[str, str]] = DAY_REPORTS) -> None:
    """Run day reports over the warehouse: for ``days``, whose transfers alone are
    read, or for every day with a transfer."""
    if days is None:
        transfers = stored(wh.moneytransaction)
        created = transfers.select(F.to_date("createDate").alias("day")).distinct().collect()
        days = sorted(r["day"] for r in created if r["day"] is not None)
    else:
        transfers = stored(wh.transfers_since(str(min(days)), str(max(days) + datetime.timedelta(days=1))))
    views = {"moneytransaction": transfers, "accountpayment": wh.accountpayment, "bank": wh.banks, "payment_type": wh.purposes}
    run_day_reports(wh.spark, views, reports, days, path)


def report_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The purpose and bank reports of every day on which a transfer was made."""
    path = new_work_dir(spark, "report-history")
    report_days(Warehouse(spark, root), path)
    return read_report_history(spark, path)
