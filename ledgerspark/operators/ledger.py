"""Balances and statements: running balances, closing balances, recent
transfers and bulk posting of transfer requests.

A transfer debits the sender ``amount + fees`` (leg 1) and then credits the
payee ``amount`` (leg 2), in ``(transID, leg)`` order; there is no overdraft
rule, so a balance is a plain prefix sum (see
:func:`ledgerspark.functions.sequence.running_total`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import money, sequence, text
from ledgerspark.operators import warehouse_sql as W
from ledgerspark.operators.reports import first_account_rows
from ledgerspark.plans.views import Warehouse
from ledgerspark.session import new_work_dir, stored, use_utc
from ledgerspark.sources.tables import read_table

STATEMENT_ROWS = 7
OPENING_BALANCE = "1000000.00"


def transfer_deltas(mt: DataFrame) -> DataFrame:
    """(accountPayID, transID, leg, delta) for both legs of every transfer."""
    debit = (-(F.col("amount") + F.col("fees"))).cast("decimal(14,2)")
    credit = F.col("amount").cast("decimal(14,2)")
    legs = F.array(
        F.struct(F.col("fromBankAccount").alias("accountPayID"), F.lit(1).alias("leg"), debit.alias("delta")),
        F.struct(F.col("toBankAccount").alias("accountPayID"), F.lit(2).alias("leg"), credit.alias("delta")),
    )
    return mt.select("transID", F.inline(legs))


def opening_balances(ap: DataFrame) -> DataFrame:
    return first_account_rows(ap).select("accountPayID", F.col("surplus").alias("opening"))


def running_balances(mt: DataFrame, ap: DataFrame, bucket_width: int = sequence.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Balance of every account after each leg of every transfer."""
    legs = transfer_deltas(mt)
    bal = sequence.running_total(
        legs,
        "accountPayID",
        sequence.id_bucket("transID", bucket_width),
        ["transID", "leg"],
        "delta",
        "balance",
        opening_balances(ap),
    )
    return bal.select(
        "accountPayID", "transID", "leg", "delta", F.col("balance").cast("decimal(18,2)").alias("balance")
    )


def closing_balances(mt: DataFrame, ap: DataFrame) -> DataFrame:
    """Opening balance plus every leg, per account (a partial aggregate; no window)."""
    totals = transfer_deltas(mt).groupBy("accountPayID").agg(F.sum("delta").alias("moved"))
    opening = opening_balances(ap)
    return opening.join(totals, "accountPayID", "left").select(
        "accountPayID",
        (F.coalesce(F.col("opening"), F.lit(0)) + F.coalesce(F.col("moved"), F.lit(0)))
        .cast("decimal(18,2)")
        .alias("balance"),
    )


def account_balances(ai: DataFrame, ap: DataFrame, mt: DataFrame) -> DataFrame:
    """Each user's account number, closing balance and statement text."""
    users = ai.select("userID", "username").join(ap.select("userID", "accountPayID"), "userID")
    j = users.join(closing_balances(mt, ap), "accountPayID", "left")
    return j.select(
        "username", "accountPayID", "balance", money.statement_text(F.col("balance")).alias("statement")
    )


def recent_transactions(mt: DataFrame, k: int = STATEMENT_ROWS) -> DataFrame:
    """Each account's ``k`` latest transfers; a self-transfer shows once, as sent.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a very busy account sends at most ``k`` rows per map task."""
    sides = F.array(
        F.struct(F.col("fromBankAccount").alias("accountPayID"), F.lit(1).alias("sender")),
        F.struct(F.col("toBankAccount").alias("accountPayID"), F.lit(0).alias("sender")),
    )
    rows = mt.select("transID", "amount", "status", "createDate", "fromBankAccount", "toBankAccount", F.inline(sides))
    rows = rows.where(~((F.col("sender") == 0) & F.col("fromBankAccount").eqNullSafe(F.col("toBankAccount"))))
    w = Window.partitionBy("accountPayID").orderBy(F.desc("createDate"), F.desc("transID"), F.desc("sender"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "accountPayID", F.col("rank").cast("int"), "transID", "amount", "status", "createDate", F.col("sender").cast("int")
    )


def transfer_velocity(transfers: DataFrame) -> DataFrame:
    """Per transfer, how many its sender made in the hour that ends with it.

    Windows run over counts per account and second, cut into clock hours; an
    hour's counts are also dealt to the next one.  A very busy account is thus
    spread over as many tasks as it has busy hours."""
    sent = transfers.select(
        "transID", F.col("fromBankAccount").alias("accountPayID"), "createDate",
        F.unix_seconds(F.col("createDate").cast("timestamp")).alias("_second"),
    )
    hour = F.floor(F.col("_second") / 3600)
    counts = sent.groupBy("accountPayID", "_second").agg(F.count(F.lit(1)).alias("n"))
    dealt = counts.withColumn("_hour", F.explode(F.array(hour, hour + 1)))
    last_hour = Window.partitionBy("accountPayID", "_hour").orderBy("_second").rangeBetween(-3599, 0)
    sums = dealt.withColumn("transfers_last_hour", F.sum("n").over(last_hour)).where(F.col("_hour") == hour)
    return sent.join(sums.select("accountPayID", "_second", "transfers_last_hour"), ["accountPayID", "_second"]).select(
        "transID", "accountPayID", "createDate", "transfers_last_hour"
    )


def monthly_statements(mt: DataFrame, ap: DataFrame) -> DataFrame:
    """Opening balance, money in and out, fees and closing balance of every
    account and month with a transfer.  Months are summed before the running
    balance, which then sees one row per account and month."""
    amount, fee, none = F.coalesce("amount", F.lit(0)), F.coalesce("fees", F.lit(0)), F.lit(0)
    sides = F.array(
        F.struct(F.col("fromBankAccount").alias("accountPayID"), none.cast("decimal(18,2)").alias("i"),
                 amount.cast("decimal(18,2)").alias("o"), fee.cast("decimal(18,2)").alias("f")),
        F.struct(F.col("toBankAccount").alias("accountPayID"), amount.cast("decimal(18,2)").alias("i"),
                 none.cast("decimal(18,2)").alias("o"), none.cast("decimal(18,2)").alias("f")),
    )
    months = (
        mt.select(F.trunc("createDate", "month").alias("month"), F.inline(sides)).groupBy("accountPayID", "month")
        .agg(F.sum("i").alias("money_in"), F.sum("o").alias("money_out"), F.sum("f").alias("fees"))
    )
    upto = Window.partitionBy("accountPayID").orderBy("month")
    net = F.col("money_in") - F.col("money_out") - F.col("fees")
    rows = months.withColumn("_net", net).withColumn("_moved", F.sum("_net").over(upto)).join(
        opening_balances(ap), "accountPayID", "left"
    )
    closing = F.coalesce("opening", F.lit(0)) + F.col("_moved")
    money_ = lambda c, name: c.cast("decimal(18,2)").alias(name)
    return rows.select(
        "accountPayID", "month", money_(closing - F.col("_net"), "opening_balance"), money_(F.col("money_in"), "money_in"),
        money_(F.col("money_out"), "money_out"), money_(F.col("fees"), "fees"), money_(closing, "closing_balance"),
    )


def feed_accounts(account_feed: DataFrame, banks: DataFrame) -> DataFrame:
    """One account per trimmed number (smallest userID wins) with its opening
    balance and the alias of its bank (matched ignoring case and blanks)."""
    a = account_feed.select(
        text.strip("accountPayID").alias("accountPayID"), "userID", "surplus", "banktype", "citizenID"
    )
    first = a.groupBy("accountPayID").agg(
        F.min_by(F.struct("surplus", "banktype", "citizenID", "userID"), "userID").alias("a")
    ).select("accountPayID", "a.*")
    keyed = banks.select(F.lower("aliasName").alias("_alias"), "aliasName")
    j = first.join(keyed, F.lower(text.strip(first["banktype"])) == keyed["_alias"], "left")
    return j.select(
        "accountPayID",
        "userID",
        F.col("surplus").cast("decimal(14,2)").alias("opening"),
        F.col("aliasName").alias("bankAlias"),
        F.col("citizenID"),
    )


def post_transfers(requests: DataFrame, account_feed: DataFrame, banks: DataFrame) -> dict[str, DataFrame]:
    """Validate, charge and post transfer requests.

    Returns ``decided`` (every request with its decision, fee and balance),
    ``result`` (the per-request summary), ``accounts`` and ``closing``
    (balance per account after all posted transfers)."""
    cols = requests.columns
    one = requests.groupBy("transID").agg(F.min(F.struct(*cols)).alias("r")).select("r.*")
    one = one.withColumn("fromBankAccount", text.strip("fromBankAccount")).withColumn(
        "toBankAccount", text.strip("toBankAccount")
    ).withColumnRenamed("surplus", "requested_surplus").withColumnRenamed("status", "requested_status").drop("fees")
    accts = stored(feed_accounts(account_feed, banks))
    sender = accts.select(F.col("accountPayID").alias("fromBankAccount"), F.lit(True).alias("_sender"))
    payee = accts.select(F.col("accountPayID").alias("toBankAccount"), F.col("bankAlias").alias("_payee_bank"), F.lit(True).alias("_payee"))
    j = one.join(sender, "fromBankAccount", "left").join(payee, "toBankAccount", "left")
    payee_ok = F.coalesce(F.col("_payee") & (F.col("_payee_bank") == F.col("toBankType")), F.lit(False))
    reason = F.when(F.col("_sender").isNull(), F.lit("unknown sender")).when(~payee_ok, F.lit("unknown payee"))
    decided = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = stored(decided.withColumn(
        "fees", F.when(F.col("accepted"), money.transfer_fee(F.col("amount")))
    ).drop("_sender", "_payee", "_payee_bank"))
    posted = decided.where("accepted")
    legs = transfer_deltas(posted)
    bal = sequence.running_total(
        legs,
        "accountPayID",
        sequence.id_bucket("transID"),
        ["transID", "leg"],
        "delta",
        "balance",
        accts.select("accountPayID", "opening"),
    )
    after_debit = bal.where(F.col("leg") == 1).select("transID", F.col("balance").try_cast("decimal(14,2)").alias("surplus"))
    full = decided.join(after_debit, "transID", "left").select(
        *[c for c in decided.columns if c not in ("fees",)],
        F.col("fees").cast("decimal(7,2)").alias("fees"),
        F.when(F.col("accepted"), F.col("surplus")).alias("surplus"),
        F.when(F.col("accepted"), F.lit("Success")).alias("status"),
    )
    return {
        "decided": full,
        "result": full.select(*RESULT_COLUMNS),
        "accounts": accts,
        "closing": closing_from_posted(full.where("accepted"), accts),
    }


RESULT_COLUMNS = ("transID", "accepted", "reason", "fees", "surplus", "status")


def closing_from_posted(posted: DataFrame, accts: DataFrame) -> DataFrame:
    """Closing balance per account: opening plus every posted leg."""
    moved = transfer_deltas(posted).groupBy("accountPayID").agg(F.sum("delta").alias("moved"))
    return accts.join(moved, "accountPayID", "left").select(
        "accountPayID",
        (F.col("opening") + F.coalesce(F.col("moved"), F.lit(0))).cast("decimal(18,2)").alias("balance"),
    )


# Jobs over the landed tables of a folder.

def running_balances_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return running_balances(w.moneytransaction, w.accountpayment)


def account_balances_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return account_balances(w.accountinfo, w.accountpayment, w.moneytransaction)


def recent_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return recent_transactions(w.moneytransaction)


def transfer_velocity_job(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per sender in sliding one-hour windows, a common fraud signal."""
    return transfer_velocity(Warehouse(spark, root).curated_transactions)


def monthly_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement of every account."""
    wh = Warehouse(spark, root)
    return monthly_statements(wh.moneytransaction, wh.accountpayment)


def post_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Post every transfer request of the feed; write accepted transfers,
    rejects and closing balances, and return the per-request result.

    The posting plan runs once: its full per-request rows are written first,
    and the three outputs are cheap scans of that table."""
    use_utc(spark)
    out = post_transfers(
        read_table(spark, root, "transaction_feed"),
        read_table(spark, root, "account_feed"),
        read_table(spark, root, "banks"),
    )
    work = new_work_dir(spark, "post_transfers")
    out["decided"].write.parquet(f"{work}/decided")
    decided = spark.read.parquet(f"{work}/decided")
    posted = decided.where("accepted")
    posted.select(
        "transID", "fromBankAccount", "toBankAccount", "amount", "method", "fees", "surplus",
        "savingType", "content", "createDate", "status",
    ).write.parquet(f"{work}/accepted")
    decided.where(~F.col("accepted")).select(
        "transID", "fromBankAccount", "toBankAccount", "toBankType", "amount", "reason"
    ).write.parquet(f"{work}/rejects")
    closing_from_posted(posted, out["accounts"]).write.parquet(f"{work}/closing")
    return decided.select(*RESULT_COLUMNS)


# Reference SQL (DuckDB).

_LEGS = """legs AS (
  SELECT fromBankAccount AS accountPayID, transID, 1 AS leg, CAST(-(amount + fees) AS DECIMAL(14,2)) AS delta FROM w_moneytransaction
  UNION ALL
  SELECT toBankAccount, transID, 2, CAST(amount AS DECIMAL(14,2)) FROM w_moneytransaction),
opening AS (SELECT accountPayID, arg_min(surplus, userID) AS opening FROM w_accountpayment GROUP BY accountPayID)"""

RUNNING_BALANCES_SQL = W.with_tables(
    W.CURATED_ACCOUNTS, W.CURATED_TRANSACTIONS, W.SPLIT_MONEYTRANSACTION, W.SPLIT_ACCOUNTPAYMENT, _LEGS
) + """
SELECT l.accountPayID, l.transID, l.leg, l.delta,
       CAST(coalesce(o.opening, 0) + sum(coalesce(l.delta, 0)) OVER (PARTITION BY l.accountPayID ORDER BY l.transID, l.leg
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
FROM legs l LEFT JOIN opening o USING (accountPayID)
"""

ACCOUNT_BALANCES_SQL = W.with_tables(
    W.CURATED_ACCOUNTS, W.CURATED_TRANSACTIONS, W.SPLIT_MONEYTRANSACTION, W.SPLIT_ACCOUNTPAYMENT, W.SPLIT_ACCOUNTINFO, _LEGS
) + """,
closing AS (
  SELECT o.accountPayID, CAST(coalesce(o.opening, 0) + coalesce(m.moved, 0) AS DECIMAL(18,2)) AS balance
  FROM opening o LEFT JOIN (SELECT accountPayID, sum(delta) AS moved FROM legs GROUP BY accountPayID) m USING (accountPayID))
SELECT i.username, p.accountPayID, c.balance,
       CASE WHEN c.balance IS NULL THEN NULL ELSE
         (CASE WHEN c.balance < 0 THEN '-' ELSE '' END) ||
         format('{:,}', CAST(trunc(abs(c.balance)) AS BIGINT)) || '.' ||
         CASE WHEN CAST(round((abs(c.balance) - trunc(abs(c.balance))) * 100) AS INTEGER) % 10 = 0
              THEN CAST(CAST(round((abs(c.balance) - trunc(abs(c.balance))) * 100) AS INTEGER) // 10 AS VARCHAR)
              ELSE lpad(CAST(CAST(round((abs(c.balance) - trunc(abs(c.balance))) * 100) AS INTEGER) AS VARCHAR), 2, '0') END
         || ' VND' END AS statement
FROM w_accountinfo i JOIN w_accountpayment p USING (userID) LEFT JOIN closing c ON c.accountPayID = p.accountPayID
"""

RECENT_TRANSACTIONS_SQL = W.with_tables(W.CURATED_TRANSACTIONS, W.SPLIT_MONEYTRANSACTION) + """,
sides AS (
  SELECT fromBankAccount AS accountPayID, transID, amount, status, createDate, 1 AS sender FROM w_moneytransaction
  UNION ALL
  SELECT toBankAccount, transID, amount, status, createDate, 0 FROM w_moneytransaction
  WHERE fromBankAccount IS DISTINCT FROM toBankAccount),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY accountPayID ORDER BY createDate DESC, transID DESC, sender DESC) AS rank FROM sides)
SELECT accountPayID, CAST(rank AS INTEGER) AS rank, transID, amount, status, createDate, sender FROM ranked WHERE rank <= 7
"""

POST_TRANSFERS_SQL = f"""WITH
accts AS (
  SELECT {W._strip('accountPayID')} AS accountPayID,
         arg_min(surplus, userID) AS surplus, arg_min(banktype, userID) AS banktype
  FROM account_feed GROUP BY 1),
acct_bank AS (
  SELECT a.accountPayID, CAST(a.surplus AS DECIMAL(14,2)) AS opening, b.aliasName AS bankAlias
  FROM accts a LEFT JOIN banks b ON lower({W._strip('a.banktype')}) = lower(b.aliasName)),
req AS (
  SELECT DISTINCT transID, toBankType, {W._strip('fromBankAccount')} AS fromBankAccount,
         {W._strip('toBankAccount')} AS toBankAccount, amount FROM transaction_feed),
decided AS (
  SELECT r.*, CASE WHEN s.accountPayID IS NULL THEN 'unknown sender'
                   WHEN p.accountPayID IS NULL OR NOT coalesce(p.bankAlias = r.toBankType, false) THEN 'unknown payee' END AS reason
  FROM req r LEFT JOIN acct_bank s ON s.accountPayID = r.fromBankAccount
             LEFT JOIN acct_bank p ON p.accountPayID = r.toBankAccount),
posted AS (
  SELECT *, CAST(round(CAST(amount AS DECIMAL(16,2)) * CAST(0.0002 AS DECIMAL(5,4)), 2) AS DECIMAL(7,2)) AS fees
  FROM decided WHERE reason IS NULL),
legs AS (
  SELECT fromBankAccount AS accountPayID, transID, 1 AS leg, CAST(-(CAST(amount AS DECIMAL(16,2)) + fees) AS DECIMAL(14,2)) AS delta FROM posted
  UNION ALL
  SELECT toBankAccount, transID, 2, CAST(amount AS DECIMAL(14,2)) FROM posted),
bal AS (
  SELECT l.*, coalesce(o.opening, 0) + sum(l.delta) OVER (PARTITION BY l.accountPayID ORDER BY l.transID, l.leg
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM legs l LEFT JOIN acct_bank o USING (accountPayID))
SELECT d.transID, d.reason IS NULL AS accepted, d.reason, p.fees,
       CAST(b.balance AS DECIMAL(14,2)) AS surplus, CASE WHEN d.reason IS NULL THEN 'Success' END AS status
FROM decided d LEFT JOIN posted p USING (transID) LEFT JOIN bal b ON b.transID = d.transID AND b.leg = 1
"""

TRANSFER_VELOCITY_SQL = W.with_tables(W.CURATED_TRANSACTIONS) + """
SELECT transID, fromBankAccount AS accountPayID, createDate,
       count(*) OVER (PARTITION BY fromBankAccount ORDER BY createDate
                      RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW) AS transfers_last_hour
FROM curated_transactions
"""
