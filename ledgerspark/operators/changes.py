"""Captured loan changes applied to the warehouse loan history.

Each captured ``UPDATE`` of a loan is labelled with the branch it triggers,
tested in order:

* ``status``: the old image had no status, so this is a review decision and
  overwrites ``status`` in place (type 1);
* ``repayment``: the change happened (UTC day) on or before the old expiry
  day, so it overwrites ``bad`` and ``paymentDate`` in place (type 1);
* ``overdue``: otherwise the old row stays and the new image is appended as a
  new version keyed ``(loanID, changeID)`` (type 2).

All changes of the log apply; per loan and branch only the latest (by
``changed_at``, then ``id``) counts.  "Latest" is a ``max_by`` aggregate,
which Spark computes partially on the map side, so a loan with very many
changes does not load one task.  The history is a pure function of the base
loans and the whole log, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import money, timeparse
from ledgerspark.operators import warehouse_sql as W

# Lower-case keys of a captured loan image.
LOAN_IMAGE = (
    "loanid BIGINT, accountpayid STRING, loan INT, reason STRING, job STRING, yoj DOUBLE, "
    "createdate STRING, expire STRING, period STRING, rate DOUBLE, status STRING, "
    "bad INT, score DOUBLE"
)

BRANCH_STATUS, BRANCH_REPAYMENT, BRANCH_OVERDUE = "status", "repayment", "overdue"


def decode_loan_updates(change_log: DataFrame) -> DataFrame:
    """Loan ``UPDATE`` records with both JSON images decoded."""
    opts = {"mode": "PERMISSIVE"}
    return change_log.where(
        (F.col("table_name") == "loan") & (F.col("operation") == "UPDATE")
    ).select(
        "id",
        "changed_at",
        F.from_json("old_data", LOAN_IMAGE, opts).alias("old"),
        F.from_json("new_data", LOAN_IMAGE, opts).alias("new"),
    )


def daily_loan_changes(change_log: DataFrame) -> DataFrame:
    """Every loan update with its decoded fields and branch label, which does
    not depend on the days selected."""
    d = decode_loan_updates(change_log)
    old_expire = timeparse.parse_local(F.col("old.expire"), timeparse.ISO_FORMAT)
    change_day = F.to_date(F.col("changed_at"))
    branch = (
        F.when(F.col("old.status").isNull(), F.lit(BRANCH_STATUS))
        .when(change_day <= F.to_date(old_expire), F.lit(BRANCH_REPAYMENT))
        .otherwise(F.lit(BRANCH_OVERDUE))
    )
    return d.select(
        "id",
        F.col("new.loanid").alias("loanID"),
        "changed_at",
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        F.col("old.bad").alias("old_bad"),
        F.col("new.bad").alias("new_bad"),
        old_expire.alias("old_expire"),
        timeparse.utc_seconds_local(F.col("changed_at")).alias("paymentDate"),
        branch.alias("branch"),
        F.col("new").alias("new_image"),
    )


def latest_per_branch(changes: DataFrame, branch: str) -> DataFrame:
    """The latest change of one branch per loan, by ``changed_at`` then ``id``."""
    c = changes.where(F.col("branch") == branch)
    row = F.struct("id", "new_status", "new_bad", "paymentDate", "new_image")
    order = F.struct("changed_at", "id")
    latest = c.groupBy("loanID").agg(F.max_by(row, order).alias("c"))
    return latest.select("loanID", "c.*")


def apply_status_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Base loans with ``status`` overwritten by their latest review change."""
    s = latest_per_branch(changes, BRANCH_STATUS).select(
        "loanID", F.col("new_status").alias("_status"), F.lit(True).alias("_has_status")
    )
    j = base.join(s, "loanID", "left")
    return j.withColumn(
        "status", F.when(F.col("_has_status"), F.col("_status")).otherwise(F.col("status"))
    ).drop("_status", "_has_status")


def apply_repayments(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Base loans with ``bad`` and ``paymentDate`` from their latest repayment."""
    r = latest_per_branch(changes, BRANCH_REPAYMENT).select(
        "loanID",
        F.col("new_bad").alias("_bad"),
        F.col("paymentDate").alias("_paid"),
        F.lit(True).alias("_has_repayment"),
    )
    j = base.join(r, "loanID", "left")
    has = F.col("_has_repayment")
    return (
        j.withColumn("bad", F.when(has, F.col("_bad")).otherwise(F.col("bad")))
        .withColumn("paymentDate", F.when(has, F.col("_paid")).otherwise(F.col("paymentDate")))
        .drop("_bad", "_paid", "_has_repayment")
    )


def append_overdue_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """New loan versions, one per base loan with an overdue change, from its new image."""
    o = latest_per_branch(changes, BRANCH_OVERDUE).join(base.select("loanID"), "loanID", "left_semi")
    img = F.col("new_image")
    return o.select(
        "loanID",
        F.col("id").alias("changeID"),
        img["accountpayid"].alias("accountPayID"),
        img["loan"].alias("loan"),
        img["reason"].alias("reason"),
        img["job"].alias("job"),
        img["yoj"].alias("yoj"),
        timeparse.parse_local(img["createdate"], timeparse.ISO_FORMAT).alias("createDate"),
        timeparse.parse_local(img["expire"], timeparse.ISO_FORMAT).alias("expire"),
        img["period"].alias("period"),
        img["rate"].alias("rate"),
        img["status"].alias("status"),
        img["bad"].alias("bad"),
        "paymentDate",
    )


def loan_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The warehouse loan table keyed by ``(loanID, changeID)``, all columns.

    Base rows get ``changeID`` 0 with status and repayment applied; overdue
    versions are added with their own change id."""
    applied = apply_repayments(apply_status_changes(base, changes), changes)
    base_rows = applied.withColumn("changeID", F.lit(0).cast("bigint"))
    versions = append_overdue_versions(base, changes).select(
        "loanID",
        "changeID",
        "accountPayID",
        "loan",
        "reason",
        "job",
        money.to_decimal(F.col("yoj"), 4, 2).alias("yoj"),
        "createDate",
        "expire",
        "period",
        money.to_decimal(F.col("rate"), 4, 1).alias("rate"),
        "status",
        "bad",
        "paymentDate",
    )
    cols = [
        "loanID", "changeID", "accountPayID", "loan", "reason", "job", "yoj", "createDate",
        "expire", "period", "rate", "status", "bad", "paymentDate",
    ]
    return base_rows.select(*cols).unionByName(versions.select(*cols))


def apply_loan_decisions(base: DataFrame, decisions: DataFrame) -> DataFrame:
    """Base loans with ``status`` set from the last reviewer decision, as stored."""
    last = decisions.groupBy("loanID").agg(
        F.max_by("value", F.struct("decidedAt", "decisionID")).alias("_decision"),
        F.lit(True).alias("_decided"),
    )
    j = base.join(last, "loanID", "left")
    return j.withColumn(
        "status", F.when(F.col("_decided"), F.col("_decision")).otherwise(F.col("status"))
    ).drop("_decision", "_decided")


_JSON_OPTS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def capture_updates(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Before and after JSON images of rows whose value changed between snapshots.

    NULL equals NULL in the comparison, so only real (net) changes show."""
    cols = [c for c in old.columns]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in cols])
    j = o.join(n, o[f"o_{key}"] == n[f"n_{key}"], "inner")
    same = F.struct(*[F.col(f"o_{c}").alias(c) for c in cols]).eqNullSafe(
        F.struct(*[F.col(f"n_{c}").alias(c) for c in cols])
    )
    changed = j.where(~same)
    return changed.select(
        F.col(f"n_{key}").alias(key),
        F.lit("UPDATE").alias("operation"),
        F.to_json(F.struct(*[F.col(f"o_{c}").alias(c.lower()) for c in cols]), _JSON_OPTS).alias("old_data"),
        F.to_json(F.struct(*[F.col(f"n_{c}").alias(c.lower()) for c in cols]), _JSON_OPTS).alias("new_data"),
    )


def capture_inserts(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows whose key is new in the snapshot, as JSON with an empty before image.

    Repeated keys in the snapshot give one row (the smallest image)."""
    cols = new.columns
    fresh = new.join(old.select(key).distinct(), key, "left_anti")
    one = fresh.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("r"))
    return one.select(
        F.col(key),
        F.lit("INSERT").alias("operation"),
        F.lit(None).cast("string").alias("old_data"),
        F.to_json(F.struct(*[F.col(f"r.{c}").alias(c.lower()) for c in cols]), _JSON_OPTS).alias("new_data"),
    )


# Jobs over the landed tables of a folder.

def _views(spark, root):
    from ledgerspark.plans.views import Warehouse

    return Warehouse(spark, root)


def daily_loan_changes_job(spark, root: str) -> DataFrame:
    return _views(spark, root).loan_changes.drop("new_image")


def apply_status_changes_job(spark, root: str) -> DataFrame:
    w = _views(spark, root)
    return apply_status_changes(w.loan, w.loan_changes).select("loanID", "status")


def apply_repayments_job(spark, root: str) -> DataFrame:
    w = _views(spark, root)
    return apply_repayments(w.loan, w.loan_changes).select("loanID", "bad", "paymentDate")


def append_overdue_versions_job(spark, root: str) -> DataFrame:
    w = _views(spark, root)
    return append_overdue_versions(w.loan, w.loan_changes)


def apply_loan_decisions_job(spark, root: str) -> DataFrame:
    w = _views(spark, root)
    return apply_loan_decisions(w.loan, w.t.loan_decisions).select("loanID", "status")


def capture_updates_job(spark, root: str) -> DataFrame:
    """Snapshot diff: split loans before and after the reviewers' decisions."""
    w = _views(spark, root)
    old = w.loan
    new = apply_loan_decisions(old, w.t.loan_decisions).select(*old.columns)
    return capture_updates(old, new, "loanID")


CAPTURE_SNAPSHOT_DAY = "2024-03-25"


def capture_inserts_job(spark, root: str) -> DataFrame:
    """Snapshot diff: transfers created on or after the snapshot day are new."""
    w = _views(spark, root)
    new = w.moneytransaction
    old = new.where(F.col("createDate") < F.lit(CAPTURE_SNAPSHOT_DAY).cast("timestamp_ntz"))
    return capture_inserts(old, new, "transID")


# Reference SQL (DuckDB).

def _j(doc: str, key: str, kind: str = "VARCHAR") -> str:
    return f"CASE WHEN json_valid({doc}) THEN CAST(json_extract_string({doc}, '$.{key}') AS {kind}) END"


_CHANGES = f"""changes AS (
  SELECT id, {_j('new_data', 'loanid', 'BIGINT')} AS loanID, changed_at,
         {_j('old_data', 'status')} AS old_status, {_j('new_data', 'status')} AS new_status,
         {_j('old_data', 'bad', 'INTEGER')} AS old_bad, {_j('new_data', 'bad', 'INTEGER')} AS new_bad,
         try_strptime({_j('old_data', 'expire')}, '%Y-%m-%dT%H:%M:%S') AS old_expire,
         date_trunc('second', timezone('UTC', changed_at)) AS paymentDate,
         new_data
  FROM change_log WHERE table_name = 'loan' AND operation = 'UPDATE'),
labelled AS (
  SELECT *, CASE WHEN old_status IS NULL THEN 'status'
                 WHEN CAST(timezone('UTC', changed_at) AS DATE) <= CAST(old_expire AS DATE) THEN 'repayment'
                 ELSE 'overdue' END AS branch
  FROM changes),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loanID, branch ORDER BY changed_at DESC, id DESC) AS rn FROM labelled)
  WHERE rn = 1)"""

DAILY_LOAN_CHANGES_SQL = "WITH " + _CHANGES + """
SELECT id, loanID, changed_at, old_status, new_status, old_bad, new_bad, old_expire, paymentDate, branch FROM labelled
"""

_BASE = W.with_tables(W.CURATED_LOANS, W.SPLIT_LOAN, _CHANGES)

APPLY_STATUS_CHANGES_SQL = _BASE + """
SELECT l.loanID, CASE WHEN s.id IS NOT NULL THEN s.new_status ELSE l.status END AS status
FROM w_loan l LEFT JOIN latest s ON s.loanID = l.loanID AND s.branch = 'status'
"""

APPLY_REPAYMENTS_SQL = _BASE + """
SELECT l.loanID, CASE WHEN r.id IS NOT NULL THEN r.new_bad ELSE l.bad END AS bad,
       CASE WHEN r.id IS NOT NULL THEN r.paymentDate ELSE l.paymentDate END AS paymentDate
FROM w_loan l LEFT JOIN latest r ON r.loanID = l.loanID AND r.branch = 'repayment'
"""

APPEND_OVERDUE_VERSIONS_SQL = _BASE + f"""
SELECT o.loanID, o.id AS changeID, {_j('o.new_data', 'accountpayid')} AS accountPayID,
       {_j('o.new_data', 'loan', 'INTEGER')} AS loan, {_j('o.new_data', 'reason')} AS reason,
       {_j('o.new_data', 'job')} AS job, {_j('o.new_data', 'yoj', 'DOUBLE')} AS yoj,
       try_strptime({_j('o.new_data', 'createdate')}, '%Y-%m-%dT%H:%M:%S') AS createDate,
       try_strptime({_j('o.new_data', 'expire')}, '%Y-%m-%dT%H:%M:%S') AS expire,
       {_j('o.new_data', 'period')} AS period, {_j('o.new_data', 'rate', 'DOUBLE')} AS rate,
       {_j('o.new_data', 'status')} AS status, {_j('o.new_data', 'bad', 'INTEGER')} AS bad, o.paymentDate
FROM latest o WHERE o.branch = 'overdue' AND o.loanID IN (SELECT loanID FROM w_loan)
"""

APPLY_CHANGE_BATCH_SQL = _BASE + f"""
SELECT l.loanID, CAST(0 AS BIGINT) AS changeID, l.accountPayID,
       CASE WHEN s.id IS NOT NULL THEN s.new_status ELSE l.status END AS status,
       CASE WHEN r.id IS NOT NULL THEN r.new_bad ELSE l.bad END AS bad,
       CASE WHEN r.id IS NOT NULL THEN r.paymentDate ELSE l.paymentDate END AS paymentDate, l.expire
FROM w_loan l LEFT JOIN latest s ON s.loanID = l.loanID AND s.branch = 'status'
LEFT JOIN latest r ON r.loanID = l.loanID AND r.branch = 'repayment'
UNION ALL
SELECT o.loanID, o.id, {_j('o.new_data', 'accountpayid')}, {_j('o.new_data', 'status')},
       {_j('o.new_data', 'bad', 'INTEGER')}, o.paymentDate,
       try_strptime({_j('o.new_data', 'expire')}, '%Y-%m-%dT%H:%M:%S')
FROM latest o WHERE o.branch = 'overdue' AND o.loanID IN (SELECT loanID FROM w_loan)
"""

APPLY_LOAN_DECISIONS_SQL = W.with_tables(W.CURATED_LOANS, W.SPLIT_LOAN) + """
SELECT l.loanID, d.value AS status
FROM w_loan l LEFT JOIN (SELECT loanID, arg_max(value, (decidedAt, decisionID)) AS value FROM loan_decisions GROUP BY loanID) d
USING (loanID)
"""
