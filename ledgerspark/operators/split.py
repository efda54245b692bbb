"""Reshape curated feeds into the warehouse's typed tables.

Bank aliases and purpose names are encoded by equi-joins against the two
dimension tables (20 banks, 10 purposes).  The dimensions are read from
Parquet, so Spark sees their tiny size and broadcasts them; AQE re-checks the
size at run time, and an oversized dimension would fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import money, text, timeparse


def _day(keep_day: bool) -> list[str]:
    return ["dt"] if keep_day else []


def split_accountinfo(accounts: DataFrame, keep_day: bool = False) -> DataFrame:
    """The login table; the password never reaches the curated zone."""
    return accounts.select("userID", "username", "status", "profileID", "createDate", *_day(keep_day))


def split_profileuser(accounts: DataFrame, keep_day: bool = False) -> DataFrame:
    return accounts.select(
        "profileID",
        "firstname",
        "middlename",
        "lastname",
        "gender",
        "ward",
        "district",
        "city",
        timeparse.parse_date(F.col("dateOfBirth")).alias("dateOfBirth"),
        "citizenID",
        *_day(keep_day),
    )


def bank_keys(banks: DataFrame) -> DataFrame:
    """Lower-cased alias to bankID, for curated (already lower-cased) bank types."""
    return banks.select(F.lower("aliasName").alias("_alias"), F.col("bankID"))


def purpose_keys(purposes: DataFrame) -> DataFrame:
    """Folded purpose name to typeID, for curated (lower-cased, folded) purposes."""
    return purposes.select(text.fold(F.lower("name")).alias("_purpose"), F.col("typeID"))


def split_accountpayment(accounts: DataFrame, banks: DataFrame, keep_day: bool = False) -> DataFrame:
    keys = bank_keys(banks)
    joined = accounts.join(keys, accounts["banktype"] == keys["_alias"], "left")
    return joined.select(
        "accountPayID",
        "userID",
        "bankID",
        money.to_decimal(F.col("surplus"), 12, 2).alias("surplus"),
        "status",
        "createDate",
        *_day(keep_day),
    )


def split_loan(loans: DataFrame, keep_day: bool = False) -> DataFrame:
    """Warehouse loans with empty review and repayment fields; ``keep_day``
    carries the landing day along for day-partitioned storage."""
    return loans.select(
        "loanID",
        "accountPayID",
        "loan",
        "reason",
        "job",
        money.to_decimal(F.col("yoj"), 4, 2).alias("yoj"),
        "createDate",
        "expire",
        "period",
        money.to_decimal(F.col("rate"), 4, 1).alias("rate"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("bad"),
        F.lit(None).cast("timestamp_ntz").alias("paymentDate"),
        *_day(keep_day),
    )


def _with_type_id(df: DataFrame, purposes: DataFrame) -> DataFrame:
    keys = purpose_keys(purposes)
    return df.join(keys, df["savingType"] == keys["_purpose"], "left")


def split_savingdeposit(savings: DataFrame, purposes: DataFrame, keep_day: bool = False) -> DataFrame:
    return _with_type_id(savings, purposes).select(
        "savingID",
        "accountPayID",
        money.to_decimal(F.col("money"), 12, 2).alias("money"),
        "status",
        "typeID",
        "createDate",
        "expire",
        "period",
        money.to_decimal(F.col("rate"), 4, 1).alias("rate"),
        *_day(keep_day),
    )


def split_moneytransaction(transactions: DataFrame, purposes: DataFrame, keep_day: bool = False) -> DataFrame:
    return _with_type_id(transactions, purposes).select(
        "transID",
        "fromBankAccount",
        "toBankAccount",
        money.to_decimal(F.col("amount"), 12, 2).alias("amount"),
        "method",
        "status",
        money.to_decimal(F.col("surplus"), 12, 2).alias("surplus"),
        money.to_decimal(F.col("fees"), 7, 2).alias("fees"),
        "typeID",
        "content",
        "createDate",
        *_day(keep_day),
    )
