"""End-of-day balances of all accounts, carried on from day to day.

A run reads the transfers of newly landed days only.  New days continue from the
last stored snapshot; if a transfer of an earlier day lands late, the snapshots
from that day on are corrected by its amount.  Older transfers are never read
again.

Each run writes the days it changes into partitions of its own and then records
itself; readers take each day from the last recorded run that wrote it.  A run
that fails before that leaves no trace and can be repeated, and a landing day
counts once however often it is offered.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.operators import ledger, split
from ledgerspark.plans.views import Warehouse
from ledgerspark.session import new_work_dir, stored, use_utc
from ledgerspark.sources import paths

ROWS = "accountPayID string, since date, opening decimal(18,2), balance decimal(18,2), day date, run string"


def account_openings(accounts: DataFrame, banks: DataFrame) -> DataFrame:
    """``accountPayID``, its ``opening`` balance and the day it was ``created``,
    from curated accounts."""
    created = accounts.groupBy("accountPayID").agg(F.min(F.to_date("createDate")).alias("created"))
    opening = ledger.opening_balances(split.split_accountpayment(accounts, banks))
    return created.join(opening, "accountPayID").where("accountPayID IS NOT NULL")


def daily_moves(transfers: DataFrame) -> DataFrame:
    """What each account's balance gains on each day; a NULL amount or fee is 0."""
    amount, fee = F.coalesce("amount", F.lit(0)), F.coalesce("fees", F.lit(0))
    sides = F.array(
        F.struct(F.col("fromBankAccount").alias("accountPayID"), (-(amount + fee)).cast("decimal(18,2)").alias("moved")),
        F.struct(F.col("toBankAccount").alias("accountPayID"), amount.cast("decimal(18,2)").alias("moved")),
    )
    legs = transfers.select(F.to_date("createDate").alias("day"), F.inline(sides)).where("accountPayID IS NOT NULL AND day IS NOT NULL")
    return legs.groupBy("accountPayID", "day").agg(F.sum("moved").cast("decimal(18,2)").alias("moved"))


class BalanceSnapshots:
    """Daily snapshots of all balances below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = f"{root}/days"
        self.runs_path = f"{root}/runs"

    def _runs(self) -> list:
        if not paths.exists(self.spark, self.runs_path):
            return []
        return self.spark.read.parquet(self.runs_path).orderBy("number").collect()

    def read(self, first: datetime.date | None = None) -> DataFrame:
        """The snapshots of all days, or of those from ``first`` on."""
        current: dict[datetime.date, str] = {}
        for r in self._runs():
            days = (r["last"] - r["first"]).days + 1
            current |= {r["first"] + datetime.timedelta(days=i): r["run"] for i in range(days)}
        found = [f"{self.rows_path}/day={d}/run={run}" for d, run in current.items() if first is None or d >= first]
        if not found:
            return self.spark.createDataFrame([], ROWS)
        return self.spark.read.schema(ROWS).option("basePath", self.rows_path).parquet(*found)

    def add(self, transfers: DataFrame, openings: DataFrame) -> None:
        """Apply the ``transfers`` of the landing days ``dt`` not applied yet.
        ``openings`` are those of all accounts known by now."""
        runs = self._runs()
        done = {d for r in runs for d in r["landed"]}
        landed = sorted({r["dt"] for r in transfers.select("dt").distinct().collect()} - done)
        moves = stored(daily_moves(transfers.where(F.col("dt").isin(landed))))
        last = max((r["last"] for r in runs), default=None)
        end = max(filter(None, [last, moves.agg(F.max("day")).first()[0]]), default=None)
        if end is None:
            return

        known = self.read(last).where(F.col("day") == F.lit(last)).select(
            "accountPayID", F.col("since").alias("was_since"), F.col("opening").alias("was_opening"), (F.col("balance") - F.col("opening")).alias("was_moved")
        )
        first_move = moves.groupBy("accountPayID").agg(F.min("day").alias("first_move"))
        joined = known.join(openings, "accountPayID", "full").join(first_move, "accountPayID", "full").select(
            "*", F.least("was_since", "created", "first_move").alias("since"),
        ).drop("opening").join(openings.select("accountPayID", "opening"), "accountPayID", "left")
        opening = F.coalesce("opening", "was_opening", F.lit(0)).cast("decimal(18,2)")
        accounts = stored(joined.where(F.col("since") <= F.lit(end)).withColumn("opening", opening))
        same = (F.col("since") == F.col("was_since")) & (F.col("opening") == F.col("was_opening"))
        changed = F.when(F.coalesce(same, F.lit(False)), F.col("first_move")).otherwise(F.col("since"))
        start = min(filter(None, [accounts.agg(F.min(changed)).first()[0], last and last + datetime.timedelta(days=1)]))
        if start > end:
            return

        before = self.read(start).select("accountPayID", "day", (F.col("balance") - F.col("opening")).alias("then_moved"))
        grid = accounts.withColumn("day", F.explode(F.sequence(F.greatest("since", F.lit(start)), F.lit(end))))
        rows = grid.join(before, ["accountPayID", "day"], "left").join(moves, ["accountPayID", "day"], "left")
        carried = F.when(F.col("day") > F.lit(last), F.col("was_moved")).otherwise(F.col("then_moved"))
        upto = Window.partitionBy("accountPayID").orderBy("day")
        balance = F.col("opening") + F.coalesce(carried, F.lit(0)) + F.coalesce(F.sum("moved").over(upto), F.lit(0))
        run = uuid.uuid4().hex
        (
            rows.select("accountPayID", "since", "opening", balance.cast("decimal(18,2)").alias("balance"), "day", F.lit(run).alias("run"))
            .hint("rebalance", "day").write.mode("append").partitionBy("day", "run").parquet(self.rows_path)
        )
        record = self.spark.createDataFrame(
            [(len(runs), run, landed, start, end)], "number int, run string, landed array<date>, first date, last date"
        )
        record.coalesce(1).write.mode("append").parquet(self.runs_path)


def balance_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """All daily balances: one load of the older landing days, then one of each
    of the last two, as the daily batch would bring them."""
    use_utc(spark)
    wh = Warehouse(spark, root)
    transfers = split.split_moneytransaction(wh.curated_transactions, wh.purposes, keep_day=True)
    openings = stored(account_openings(wh.curated_accounts, wh.banks))
    snapshots = BalanceSnapshots(spark, new_work_dir(spark, "balances"))
    days = sorted(r["dt"] for r in wh.t.transaction_feed.select("dt").distinct().collect())
    for load in (days[:-2], days[-2:-1], days[-1:]):
        if load:
            snapshots.add(transfers.where(F.col("dt").between(load[0], load[-1])), openings)
    return snapshots.read().select("accountPayID", "day", "balance")
