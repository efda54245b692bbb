"""Reconciliation of the three records of a transfer: stored, captured, published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import text, timeparse
from ledgerspark.session import use_utc
from ledgerspark.sources.tables import read_table
from ledgerspark.streaming.transfers import decode_messages

ACCOUNTS, NUMBERS = ("fromBankAccount", "toBankAccount"), ("amount", "fees", "surplus")
COMPARED = (*ACCOUNTS, *NUMBERS, "createDate")
CAPTURED_IMAGE = (
    "transid BIGINT, frombankaccount STRING, tobankaccount STRING, amount DOUBLE, fees DOUBLE, surplus DOUBLE, createdate STRING"
)


def captured_transfers(change_log: DataFrame) -> DataFrame:
    inserts = change_log.where("table_name = 'moneytransaction' AND operation = 'INSERT'")
    image = inserts.select(F.from_json("new_data", CAPTURED_IMAGE).alias("t")).select("t.*")
    return image.withColumn("createdate", timeparse.parse_local(F.col("createdate"), timeparse.ISO_FORMAT)).toDF(
        "transID", *COMPARED
    )


def reconcile_transfers(sources: dict[str, DataFrame]) -> DataFrame:
    """``missing``: sources that cover a transfer's time without a record of
    it; ``differs``: fields whose records disagree.  Only transfers with either.

    A source covers all times from its own earliest record on.  Everything
    compared is a minimum, maximum or count, so tasks merge records before the
    shuffle."""
    records = reduce(DataFrame.unionByName, (
        df.where("transID IS NOT NULL").select(
            "transID", F.lit(name).alias("source"), *(text.strip(c).alias(c) for c in ACCOUNTS),
            *(F.col(c).cast("double").alias(c) for c in NUMBERS), F.date_trunc("second", "createDate").cast("timestamp_ntz").alias("createDate"),
        ) for name, df in sources.items()
    ))
    first = {r["source"]: r["first"] for r in records.groupBy("source").agg(F.min("createDate").alias("first")).collect()}
    held = [F.max(F.col("source") == name).alias(f"in_{name}") for name in sources]
    spread = [
        ((F.count(c) > 0) & ((F.count(c) < F.count(F.lit(1))) | (F.min(c) != F.max(c)))).alias(f"d_{c}") for c in COMPARED
    ]
    found = records.groupBy("transID").agg(F.min("createDate").alias("time"), *held, *spread)
    covered = lambda name: F.coalesce(F.col("time") >= F.lit(first.get(name)).cast("timestamp_ntz"), F.lit(False))
    listed = lambda flags: F.array_compact(F.array(*(F.when(flag, F.lit(name)) for name, flag in flags)))
    return found.select(
        "transID",
        listed((name, ~F.col(f"in_{name}") & covered(name)) for name in sources).alias("missing"),
        listed((c, F.coalesce(F.col(f"d_{c}"), F.lit(False))) for c in COMPARED).alias("differs"),
    ).where("size(missing) > 0 OR size(differs) > 0")


def reconcile_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Transfers missing from, or differing between, the stored feed, the
    change log and the published topic."""
    use_utc(spark)
    return reconcile_transfers({
        "stored": read_table(spark, root, "transaction_feed"),
        "captured": captured_transfers(read_table(spark, root, "change_log")),
        "published": decode_messages(read_table(spark, root, "transfer_messages")).where("valid"),
    })
