"""What the daily cleaning loses of each landed feed: copies, dropped rows and values
that the warehouse's types can't hold."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import text
from ledgerspark.operators import curate, split
from ledgerspark.session import use_utc
from ledgerspark.sources.tables import Tables


def feed_loss(feed: DataFrame, keep: Callable[[DataFrame], DataFrame], read: dict[str, str],
              typed: Callable[[DataFrame], list[DataFrame]]) -> DataFrame:
    """``dt``, ``landed``, ``copies``, ``dropped``, ``curated`` and ``unreadable`` of a feed.

    ``keep`` filters the feed's rows as its cleaning does; ``typed`` gives the
    warehouse rows of a feed, and ``read`` maps feed columns to theirs.  A typed
    value is only there where the feed has one, so the unreadable ones are the
    difference of two counts, and no row has to be matched with its source."""
    one, none = F.lit(1), F.lit(0)
    present = lambda df, columns: sum((F.col(c).isNotNull().cast("long") for c in columns if c in df.columns), none)
    kept = keep(feed).dropDuplicates()
    parts = [
        feed.select("dt", one.alias("landed")),
        feed.dropDuplicates().select("dt", one.alias("distinct")),
        kept.select("dt", one.alias("curated"), present(kept, read).alias("unreadable")),
        *(df.select("dt", (-present(df, read.values())).alias("unreadable")) for df in typed(feed)),
    ]
    # Counted per day before the union, so that only one row a day and part is shuffled.
    counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (p.groupBy("dt").agg(*(F.sum(c).alias(c) for c in p.columns[1:])) for p in parts),
    )
    total = {c: F.coalesce(F.sum(c), none).cast("bigint") for c in ("landed", "distinct", "curated", "unreadable")}
    return counts.groupBy("dt").agg(
        total["landed"].alias("landed"),
        (total["landed"] - total["distinct"]).alias("copies"),
        (total["distinct"] - total["curated"]).alias("dropped"),
        total["curated"].alias("curated"),
        total["unreadable"].alias("unreadable"),
    )


def feed_loss_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed, repeated, dropped and kept, and values lost, per feed and landing day."""
    use_utc(spark)
    t = Tables(spark, root)
    # One entry per name, so that no feed row is counted twice.
    banks = t.banks.groupBy(F.lower("aliasName").alias("aliasName")).agg(F.min("bankID").alias("bankID"))
    purposes = t.purposes.groupBy(text.fold(F.lower("name")).alias("name")).agg(F.min("typeID").alias("typeID"))
    accounts = lambda feed: curate.curate_accounts(feed)
    reports = {
        "account": feed_loss(
            t.account_feed, lambda feed: feed, {"banktype": "bankID", "surplus": "surplus", "dateOfBirth": "dateOfBirth"},
            lambda feed: [split.split_accountpayment(accounts(feed), banks, True), split.split_profileuser(accounts(feed), True)]),
        "loan": feed_loss(
            t.loan_feed, curate.valid_loans, {c: c for c in ("expire", "yoj", "rate")},
            lambda feed: [split.split_loan(curate.curate_loans(feed), True)]),
        "savingdeposit": feed_loss(
            t.saving_feed, curate.valid_savings, {"savingType": "typeID"} | {c: c for c in ("expire", "rate", "money")},
            lambda feed: [split.split_savingdeposit(curate.curate_savings(feed), purposes, True)]),
        "transaction": feed_loss(
            t.transaction_feed, curate.valid_transactions, {"savingType": "typeID"} | {c: c for c in ("amount", "fees", "surplus")},
            lambda feed: [split.split_moneytransaction(curate.curate_transactions(feed), purposes, True)]),
    }
    return reduce(DataFrame.unionByName, (df.select(F.lit(feed).alias("feed"), "*") for feed, df in reports.items()))
