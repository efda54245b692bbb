"""Erase customers from every stored dataset.

Rows that describe a customer or an account of theirs are deleted.  Records that
others need too (transfers, captured changes, messages, logs) stay, with the
customer's account numbers masked wherever their texts mention them.

Texts and account numbers meet on whole runs of letters and digits, so the work
doesn't grow with the number of accounts times the size of the texts; a pattern of the
few numbers found in a text then replaces them exactly.  Nothing is cached or
checkpointed, since such copies would keep the erased values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions import text

OWNED = {"account_feed": "citizenID", "credit_history": "citizenID", "loan_feed": "accountPayID", "saving_feed": "accountPayID"}
SHARED = ("transaction_feed", "change_log", "transfer_messages", "api_log_lines")
MASK = "erased"
WORD = r"[\p{L}\p{N}]"
BROADCAST_KEYS = 1_000_000  # account numbers up to which every task gets them all


def _keys(values: DataFrame) -> DataFrame:
    """The distinct ``key`` values of a one-column table, trimmed, without empty ones."""
    return values.toDF("key").select(text.strip("key").alias("key")).where("key != ''").distinct()


def _sent_to_tasks(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast if there are few, so that the words of all texts,
    which are many times the texts themselves, are looked up where they are read."""
    return F.broadcast(keys) if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS else keys


def _numbers_in(texts: DataFrame, columns: list[str], accounts: DataFrame) -> DataFrame:
    """``_text``, the hash of a row's texts, and ``numbers``, a pattern of the accounts
    that they may mention.  A hash shared by chance only adds alternatives to a pattern."""
    # Numbers without any letter or digit have the empty run, which every text has.
    runs = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(F.concat_ws("\n", *columns), F.lit(f"({WORD}+)"))))
    held = texts.select("_text", F.explode(runs).alias("run"))
    known = accounts.select(
        F.regexp_extract("key", f"{WORD}+", 0).alias("run"), F.length("key").alias("size"),
        F.regexp_replace("key", f"((?!{WORD}).)", r"\\$1").alias("escaped"),
    )
    found = held.join(known, "run").groupBy("_text").agg(F.sort_array(F.collect_set(F.struct("size", "escaped")), asc=False).alias("n"))
    either = F.array_join("n.escaped", "|")
    return found.select("_text", F.concat(F.lit(f"(?<!{WORD})(?:"), either, F.lit(f")(?!{WORD})")).alias("numbers"))


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def mask_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """``df`` with each account number in its text columns masked, unless a letter or
    digit touches it."""
    columns = _text_columns(df)
    texts = df.withColumn("_text", F.xxhash64(*columns))
    j = texts.join(_numbers_in(texts, columns, accounts), "_text", "left")

    def clean(c: str) -> Column:
        return F.when(F.col("numbers").isNull(), F.col(c)).otherwise(F.regexp_replace(c, F.col("numbers"), F.lit(MASK)))

    return j.select(*(clean(c).alias(c) if c in columns else c for c in df.columns))


def _masked_rows(before: DataFrame, after: DataFrame) -> int:
    """The rows of ``before`` whose texts were masked: no row of ``after`` has such
    texts any more.  Only hashes of the texts are compared, equal ones as one."""
    columns = _text_columns(before)
    texts = [F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b")]
    gone = before.groupBy(*texts).count().join(after.select(*texts).distinct(), ["a", "b"], "left_anti")
    return gone.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]


def erase_customers(tables: dict[str, DataFrame], citizens: DataFrame, out: str) -> DataFrame:
    """Write every table without the customers whose citizen IDs ``citizens`` holds to
    ``<out>/<table>.parquet``; returns the rows deleted, masked and left per table.

    Their accounts are those of all their rows in the account feed, also if others
    hold them too.  Point readers at ``out`` and then drop the old files."""
    people, feed = _keys(citizens), tables["account_feed"]
    accounts = _sent_to_tasks(_keys(feed.join(people, text.strip("citizenID") == F.col("key"), "left_semi").select("accountPayID")))
    spark, counts = feed.sparkSession, []
    for name, df in tables.items():
        if name in OWNED:
            erased = people if OWNED[name] == "citizenID" else accounts
            left = df.join(erased, text.strip(OWNED[name]) == F.col("key"), "left_anti")
        else:
            left = mask_accounts(df, accounts)
        path = os.path.join(out, f"{name}.parquet")
        left.write.parquet(path)
        stored = spark.read.parquet(path)
        remaining = stored.count()
        counts.append((name, df.count() - remaining, 0 if name in OWNED else _masked_rows(df, stored), remaining))
    return spark.createDataFrame(counts, "dataset string, deleted bigint, masked bigint, remaining bigint")
