"""Loans and customers across products: the bank's risk and customer views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import closing_balances
from ledgerspark.operators.reports import first_account_rows
from ledgerspark.plans.views import Warehouse


def current_loans(history: DataFrame) -> DataFrame:
    """The newest version of every loan."""
    columns = [c for c in history.columns if c != "loanID"]
    newest = F.max_by(F.struct(*columns), "changeID").alias("l")
    return history.groupBy("loanID").agg(newest).select("loanID", "l.*")


def open_loans(history: DataFrame) -> DataFrame:
    """Accepted loans that are not repaid: running or defaulted."""
    return current_loans(history).where("status = 'accept' AND (bad IS NULL OR bad = 1)")


def loan_portfolio_by_bank(history: DataFrame, ap: DataFrame, banks: DataFrame) -> DataFrame:
    """Open principal and default share per bank; a row without a bank holds
    the open loans whose account or bank is unknown, if there are any."""
    per_account = open_loans(history).groupBy("accountPayID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("loan").alias("open"), F.sum(F.when(F.col("bad") == 1, F.col("loan"))).alias("lost")
    )
    per_bank = (
        per_account.join(first_account_rows(ap).select("accountPayID", "bankID"), "accountPayID", "left")
        .groupBy("bankID").agg(F.sum("n").alias("n"), F.sum("open").alias("open"), F.sum("lost").alias("lost"))
    )
    rows = banks.select("bankID", "aliasName").join(per_bank, "bankID", "left").unionByName(
        per_bank.where("bankID IS NULL").withColumn("aliasName", F.lit(None).cast("string"))
    )
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return rows.select(
        "bankID", "aliasName", total("n").alias("open_loans"), total("open").alias("open_principal"),
        total("lost").alias("defaulted_principal"),
        F.try_divide(total("lost").cast("double"), total("open").cast("double")).alias("default_share"),
    )


def customer_overview(accounts: DataFrame, ap: DataFrame, mt: DataFrame, deposits: DataFrame, history: DataFrame) -> DataFrame:
    """One row per citizen over all their accounts.  Every product is summed
    per account first, so logins that share an account count nothing twice."""
    held = accounts.where("citizenID IS NOT NULL").select("citizenID", "accountPayID").distinct()
    saved = deposits.groupBy("accountPayID").agg(F.sum("money").alias("saved"))
    owed = open_loans(history).groupBy("accountPayID").agg(F.sum("loan").alias("owed"))
    bad = history.groupBy("accountPayID").agg(F.max(F.coalesce(F.col("bad") == 1, F.lit(False))).alias("failed"))
    rows = held
    for part in (closing_balances(mt, ap), saved, owed, bad):
        rows = rows.join(part, "accountPayID", "left")
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return rows.groupBy("citizenID").agg(
        F.count("accountPayID").alias("account_count"), total("balance", "decimal(22,2)").alias("balance"),
        total("saved", "decimal(22,2)").alias("deposit_total"), total("owed", "bigint").alias("open_principal"),
        F.coalesce(F.max("failed"), F.lit(False)).alias("defaulted"),
    )


def loan_portfolio_by_bank_job(spark: SparkSession, root: str) -> DataFrame:
    """Open loan principal and default share per bank."""
    wh = Warehouse(spark, root)
    return loan_portfolio_by_bank(wh.loan_history, wh.accountpayment, wh.banks)


def customer_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, balance, deposits, open loans and defaults of every customer."""
    wh = Warehouse(spark, root)
    return customer_overview(wh.curated_accounts, wh.accountpayment, wh.moneytransaction, wh.savingdeposit, wh.loan_history)
