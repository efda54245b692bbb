"""Data quality against the operational schema: for each landed feed, count
the rows that would break the operational tables' primary-key, foreign-key,
NOT NULL, length and precision rules.

The rules are data (``RULES``), checked with one aggregate pass per feed for
the row-local rules of all tables it feeds (``count_if`` per rule), one
partial aggregate per primary key, and one anti join per foreign key against
the referenced keys.

Exact copies of a row are one row, as the feeds promise that rows equal in
their key are copies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import text
from ledgerspark.sources.tables import Tables


@dataclass
class TableRules:
    """The operational rules of one table, over the columns of its feed."""

    table: str
    feed: str
    key: str
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    decimal: dict[str, tuple[int, int]] = field(default_factory=dict)
    foreign: dict[str, str] = field(default_factory=dict)  # column -> referenced key set


# Operational schema rules: NOT NULL columns, VARCHAR lengths, DECIMAL
# precision and scale, and foreign keys, per table, as fed by its feed.
RULES = (
    TableRules("payment_type", "purposes", "typeID", ("typeID", "name", "description"),
               {"name": 100, "description": 255}),
    TableRules("bank", "banks", "bankID",
               ("bankID", "bankName", "aliasName", "description", "status", "dateOfEstablishment"),
               {"bankName": 100, "aliasName": 50, "description": 255}),
    TableRules("credithistory", "credit_history", "citizenID",
               ("citizenID", "mortdue", "value", "derog", "delinq", "clage", "ninq", "clno", "debtinc"),
               {"citizenID": 50},
               {"mortdue": (10, 2), "value": (10, 2), "derog": (10, 0), "delinq": (10, 2), "clage": (10, 5),
                "ninq": (10, 0), "clno": (10, 0), "debtinc": (10, 5)}),
    TableRules("profileuser", "account_feed", "userID",
               ("firstname", "middlename", "lastname", "gender", "placeOfPermanent", "dateOfBirth", "citizenID"),
               {"firstname": 20, "middlename": 20, "lastname": 20, "gender": 20, "placeOfPermanent": 255,
                "citizenID": 20},
               foreign={"citizenID": "citizen"}),
    TableRules("accountinfo", "account_feed", "userID",
               ("userID", "username", "password", "status", "createDate"),
               {"username": 50, "password": 50}),
    TableRules("accountpayment", "account_feed", "accountPayID",
               ("accountPayID", "userID", "banktype", "surplus", "status", "createDate"),
               {"accountPayID": 50}, {"surplus": (12, 2)}, {"banktype": "bank_alias"}),
    TableRules("moneytransaction", "transaction_feed", "transID",
               ("transID", "fromBankAccount", "toBankAccount", "amount", "method", "status", "fees",
                "surplus", "savingType", "content", "createDate"),
               {"fromBankAccount": 50, "toBankAccount": 50, "method": 20, "status": 50, "content": 255},
               {"amount": (12, 2), "fees": (7, 2), "surplus": (12, 2)},
               {"fromBankAccount": "account", "toBankAccount": "account", "savingType": "purpose"}),
    TableRules("loan", "loan_feed", "loanID",
               ("loanID", "accountPayID", "loan", "reason", "job", "yoj", "createDate", "expire", "period",
                "rate"),
               {"accountPayID": 50, "reason": 50, "job": 50, "period": 50},
               {"yoj": (4, 2), "rate": (4, 1)},
               {"accountPayID": "account"}),
    TableRules("savingdeposit", "saving_feed", "savingID",
               ("savingID", "accountPayID", "money", "status", "savingType", "createDate", "expire", "period",
                "rate"),
               {"accountPayID": 50, "status": 50, "period": 50},
               {"money": (12, 2), "rate": (4, 1)},
               {"accountPayID": "account", "savingType": "purpose"}),
)


def key_sets(t: Tables) -> dict[str, tuple[DataFrame, Column]]:
    """Referenced key sets as ``(distinct keys, how a referencing value is
    normalised)``: account numbers trimmed, bank aliases exact, purposes by
    folded name, citizens trimmed."""
    return {
        "account": (
            t.account_feed.select(text.strip("accountPayID").alias("_ref")).distinct(),
            lambda c: text.strip(c),
        ),
        "bank_alias": (t.banks.select(F.col("aliasName").alias("_ref")).distinct(), lambda c: c),
        "purpose": (
            t.purposes.select(text.fold(F.lower("name")).alias("_ref")).distinct(),
            lambda c: text.clean_text(c),
        ),
        "citizen": (
            t.credit_history.select(text.strip("citizenID").alias("_ref")).distinct(),
            lambda c: text.strip(c),
        ),
    }


def _checks(rules: TableRules) -> list[tuple[str, str, str, Column]]:
    """``(table, rule, column, violating-row condition)`` of the row-local rules."""
    checks = []
    for c in rules.not_null:
        checks.append((rules.table, "not null", c, F.col(c).isNull()))
    for c, n in rules.max_length.items():
        checks.append((rules.table, f"length <= {n}", c, F.length(F.col(c).cast("string")) > n))
    for c, (p, s) in rules.decimal.items():
        bad = F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull()
        checks.append((rules.table, f"decimal({p},{s})", c, bad))
    return checks


def _row_local_counts(checks: list[tuple[str, str, str, Column]], rows: DataFrame) -> DataFrame:
    """All row-local rules of one feed in a single aggregate pass."""
    row = rows.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, _, cond) in enumerate(checks)])
    stack = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(rule).alias("rule"),
                F.lit(col).alias("column_name"),
                F.col(f"c{i}").alias("violations"),
            )
            for i, (table, rule, col, _) in enumerate(checks)
        ]
    )
    return row.select(F.inline(stack))


def _primary_key(rules: TableRules, rows: DataFrame) -> DataFrame:
    """Rows whose key is NULL or shared with another, different row."""
    groups = rows.groupBy(rules.key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.col(rules.key).isNull() | (F.col("_n") > 1)
    return groups.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).alias("violations")).select(
        F.lit("primary key").alias("rule"), F.lit(rules.key).alias("column_name"), "violations"
    )


def _foreign_key(column: str, rows: DataFrame, keys: DataFrame, normalise) -> DataFrame:
    refs = rows.select(normalise(F.col(column)).alias("_ref")).where(F.col("_ref").isNotNull())
    counts = refs.groupBy("_ref").agg(F.count(F.lit(1)).alias("_n"))  # a hot key becomes one row
    missing = counts.join(keys, "_ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
        F.lit("foreign key").alias("rule"), F.lit(column).alias("column_name"), "violations"
    )


def constraint_violations(t: Tables, rules=RULES) -> DataFrame:
    """``(table_name, rule, column_name, violations)`` for every rule.

    Each feed is de-duplicated once and all its tables' row-local rules are
    counted in one pass; keys and foreign keys are one aggregate or anti
    join each over the same de-duplicated rows."""
    refs = key_sets(t)
    parts = []
    for feed in dict.fromkeys(r.feed for r in rules):
        feed_rules = [r for r in rules if r.feed == feed]
        rows = getattr(t, feed).dropDuplicates()
        parts.append(_row_local_counts([c for r in feed_rules for c in _checks(r)], rows))
        for r in feed_rules:
            parts.append(_primary_key(r, rows).withColumn("table_name", F.lit(r.table)))
            for c, ref in r.foreign.items():
                keys, normalise = refs[ref]
                parts.append(_foreign_key(c, rows, keys, normalise).withColumn("table_name", F.lit(r.table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "column_name", F.col("violations").cast("bigint").alias("violations"))


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the operational schema in every landed feed."""
    return constraint_violations(Tables(spark, root))
