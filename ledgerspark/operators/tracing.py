"""Follow suspicious money through the accounts that pass it on.

A transfer passes money on if its sender received suspicious or passed-on money at
most ``WITHIN`` seconds before.  The search goes step by step from the suspicious
transfers; each step takes the transfers that the last one reached and finds, for
every later transfer of their receivers, the latest of them that came before it.

That lookup never pairs an account's incoming with its outgoing transfers.  Accounts
are cut into hours: within an hour one ordered pass finds the latest receipt, and
of each earlier hour only the last receipt counts.  So the busiest account is spread
over as many tasks as it has active hours.  Steps are joined by merging, never by
broadcast: each would send its transfers through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.plans.views import Warehouse
from ledgerspark.session import new_work_dir

WITHIN = 24 * 3600
HOUR = 3600
REACHED = "transID bigint, receiver string, time bigint, from_transID bigint, hops int"


def suspicious(amount: Column, created: Column) -> Column:
    """The standing alert rule: very large transfers, and those made at night."""
    return F.coalesce((amount > 20_000_000) | (F.hour(created) < 5), F.lit(False))


def _latest_receipts(sent: DataFrame, received: DataFrame, within: int) -> DataFrame:
    """``sent`` with ``brought``, the latest of ``received`` (time, transID) that the
    sender got at most ``within`` seconds before; only transfers that have one."""
    receipts = received.select(
        F.col("receiver").alias("account"), F.floor(F.col("time") / HOUR).alias("hour"), F.struct("time", "transID").alias("brought")
    )
    later = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + -(-within // HOUR)))
    carried = (
        receipts.groupBy("account", "hour").agg(F.max("brought").alias("brought"))
        .select("account", later.alias("hour"), "brought")
        .groupBy("account", "hour").agg(F.max("brought").alias("brought"))
    )
    known = receipts.unionByName(carried)
    out = sent.withColumns({"account": F.col("sender"), "hour": F.floor(F.col("time") / HOUR)})
    out = out.join(known.select("account", "hour").hint("merge"), ["account", "hour"], "left_semi")
    events = out.select("account", "hour", "time", F.lit(0).alias("kind"), F.struct(*sent.columns).alias("sent")).unionByName(
        known.select("account", "hour", F.col("brought.time").alias("time"), F.lit(1).alias("kind"), "brought"), allowMissingColumns=True
    )
    # Receipts of the same second sort behind what was sent in it, so they don't count.
    before = Window.partitionBy("account", "hour").orderBy("time", "kind", "brought").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("brought", F.last("brought", ignorenulls=True).over(before)).where("kind = 0")
    return found.where(F.col("time") - F.col("brought.time") <= within).select("sent.*", "brought")


def _next_step(others: DataFrame, last: DataFrame, known: DataFrame, within: int) -> DataFrame:
    """Those of ``others`` that pass on money of the step ``last`` and are not ``known`` yet."""
    return _latest_receipts(others, last, within).join(known.select("transID").hint("merge"), "transID", "left_anti")


def trace_money(transfers: DataFrame, alert: Column, work: str, within: int = WITHIN) -> DataFrame:
    """``transID``, ``hops``, ``from_transID`` of every transfer for which ``alert``
    holds (0 hops) or that passes such money on.

    ``transfers`` has one row per transID with ``fromBankAccount``,
    ``toBankAccount`` and ``createDate``.  Each step is stored under ``work``, so
    plans stay short however long a chain is."""
    spark = transfers.sparkSession
    every, reached = os.path.join(work, "transfers"), os.path.join(work, "reached")
    transfers.select(
        "transID", F.col("fromBankAccount").alias("sender"), F.col("toBankAccount").alias("receiver"),
        F.unix_seconds(F.col("createDate").cast("timestamp")).alias("time"), alert.alias("alert"),
    ).write.parquet(every)

    def store(rows: DataFrame, hops: int) -> DataFrame:
        path = f"{reached}/hops={hops}"
        rows.select("transID", "receiver", "time", "from_transID").write.parquet(path)
        return spark.read.schema(REACHED).parquet(path)

    all_transfers = spark.read.parquet(every)
    others = all_transfers.where("NOT alert").drop("alert")
    last, hops = store(all_transfers.where("alert").withColumn("from_transID", F.lit(None).cast("bigint")), 0), 0
    while not last.isEmpty():
        hops += 1
        known = spark.read.schema(REACHED).parquet(reached).where("hops > 0")
        last = store(_next_step(others, last, known, within).withColumn("from_transID", F.col("brought.transID")), hops)
    return spark.read.schema(REACHED).parquet(reached).select("transID", "hops", "from_transID")


def trace_suspect_money_job(spark: SparkSession, root: str) -> DataFrame:
    """Every suspicious transfer, and every one that passes its money on within a
    day, with the number of steps and the transfer that brought the money."""
    fields = ("fromBankAccount", "toBankAccount", "createDate", "amount")
    once = Warehouse(spark, root).curated_transactions.groupBy("transID").agg(F.min(F.struct(*fields)).alias("t")).select("transID", "t.*")
    return trace_money(once, suspicious(F.col("amount"), F.col("createDate")), new_work_dir(spark, "traced-money"))
