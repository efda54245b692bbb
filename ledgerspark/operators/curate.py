"""Curation of the four landed feeds.

Each feed is first de-duplicated on every raw column (so rows that differ
only in case or padding both survive), then filtered and standardised column
by column with native expressions.  ``dropDuplicates`` is a hash aggregate
with a map-side partial step, so a hot group of copies collapses before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions import text, timeparse
from ledgerspark.session import new_work_dir, use_utc
from ledgerspark.sources import zones
from ledgerspark.sources.tables import read_table

CREDIT_MEASURES = ("mortdue", "value", "derog", "delinq", "clage", "ninq", "clno", "debtinc")


def valid_loans(df: DataFrame) -> DataFrame:
    """Loans with ``loan >= 0`` and ``yoj < 50``; NULL drops, negative yoj passes."""
    return df.where((F.col("loan") >= 0) & (F.col("yoj") < 50))


def valid_savings(df: DataFrame) -> DataFrame:
    return df.where(F.col("money") >= 0)


def valid_transactions(df: DataFrame) -> DataFrame:
    return df.where((F.col("amount") >= 0) & (F.col("surplus") >= 0))


def curate_accounts(feed: DataFrame) -> DataFrame:
    """Curated accounts: one row per distinct raw row, password removed."""
    d = feed.dropDuplicates()
    place = F.col("placeOfPermanent")
    return d.select(
        "userID",
        F.col("userID").alias("profileID"),
        text.strip("username").alias("username"),
        "status",
        text.clean_text("firstname").alias("firstname"),
        text.clean_text("middlename").alias("middlename"),
        text.clean_text("lastname").alias("lastname"),
        text.lower("banktype").alias("banktype"),
        text.strip("accountPayID").alias("accountPayID"),
        "surplus",
        text.lower("gender").alias("gender"),
        text.clean_text(text.split_part(place, 0)).alias("ward"),
        text.clean_text(text.split_part(place, 1)).alias("district"),
        text.clean_text(text.split_part(place, 2)).alias("city"),
        "dateOfBirth",
        text.strip("citizenID").alias("citizenID"),
        timeparse.to_seconds(F.col("createDate")).alias("createDate"),
        "dt",
    )


def curate_loans(feed: DataFrame) -> DataFrame:
    d = valid_loans(feed).dropDuplicates()
    return d.select(
        "loanID",
        text.strip("accountPayID").alias("accountPayID"),
        timeparse.to_seconds(F.col("createDate")).alias("createDate"),
        timeparse.parse_local(F.col("expire")).alias("expire"),
        text.lower("period").alias("period"),
        "rate",
        "loan",
        text.lower("reason").alias("reason"),
        text.lower("job").alias("job"),
        "yoj",
        "dt",
    )


def curate_savings(feed: DataFrame) -> DataFrame:
    d = valid_savings(feed).dropDuplicates()
    return d.select(
        "savingID",
        text.strip("accountPayID").alias("accountPayID"),
        "money",
        text.lower("status").alias("status"),
        text.fold(text.lower("savingType")).alias("savingType"),
        timeparse.to_seconds(F.col("createDate")).alias("createDate"),
        timeparse.parse_local(F.col("expire")).alias("expire"),
        text.lower("period").alias("period"),
        "rate",
        "dt",
    )


def curate_transactions(feed: DataFrame) -> DataFrame:
    d = valid_transactions(feed).dropDuplicates()
    return d.select(
        "transID",
        text.lower("toBankType").alias("toBankType"),
        text.strip("fromBankAccount").alias("fromBankAccount"),
        text.strip("toBankAccount").alias("toBankAccount"),
        "amount",
        text.lower(text.strip("method")).alias("method"),
        text.lower("status").alias("status"),
        "fees",
        "surplus",
        text.fold(text.lower("savingType")).alias("savingType"),
        text.clean_text("content").alias("content"),
        timeparse.to_seconds(F.col("createDate")).alias("createDate"),
        "dt",
    )


# feed table -> (curation, curated schema, key, zone folder name)
FEEDS = {
    "account_feed": (curate_accounts, schemas.CURATED_ACCOUNTS, "userID", "account"),
    "loan_feed": (curate_loans, schemas.CURATED_LOANS, "loanID", "loan"),
    "saving_feed": (curate_savings, schemas.CURATED_SAVINGS, "savingID", "savingdeposit"),
    "transaction_feed": (curate_transactions, schemas.CURATED_TRANSACTIONS, "transID", "transaction"),
}


def curate_feed(
    spark: SparkSession, feed: DataFrame, feed_name: str, zone_root: str, days: list[str] | None = None
) -> DataFrame:
    """Curate the rows of ``feed`` landed on ``days`` (all if None), replace
    those days in the curated zone, even by no rows, and return them.

    Rerunning a day rewrites the same partition with the same rows."""
    fn, schema, key, folder = FEEDS[feed_name]
    path = f"{zone_root}/{folder}"
    zones.overwrite_days(fn(zones.on_days(feed, days)), path, key, days)
    return zones.on_days(zones.read_zone(spark, path, schema), days)


def _curate_job(spark: SparkSession, root: str, feed_name: str) -> DataFrame:
    use_utc(spark)
    feed = read_table(spark, root, feed_name)
    return curate_feed(spark, feed, feed_name, new_work_dir(spark, "curated"))


def curate_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean every landed day of the account feed into a curated zone."""
    return _curate_job(spark, root, "account_feed")


def curate_loans_job(spark: SparkSession, root: str) -> DataFrame:
    return _curate_job(spark, root, "loan_feed")


def curate_savings_job(spark: SparkSession, root: str) -> DataFrame:
    return _curate_job(spark, root, "saving_feed")


def curate_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return _curate_job(spark, root, "transaction_feed")
