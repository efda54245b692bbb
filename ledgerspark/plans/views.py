"""The warehouse as Spark derives it from the landed tables of one folder.

Every property is a lazy DataFrame: curation and splitting run as one plan
with the query that uses them, so Catalyst prunes columns and pushes filters
through the whole chain.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import changes, curate, split
from ledgerspark.session import use_utc
from ledgerspark.sources.tables import Tables


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)

    # Curated zone.
    @cached_property
    def curated_accounts(self) -> DataFrame:
        return curate.curate_accounts(self.t.account_feed)

    @cached_property
    def curated_loans(self) -> DataFrame:
        return curate.curate_loans(self.t.loan_feed)

    @cached_property
    def curated_savings(self) -> DataFrame:
        return curate.curate_savings(self.t.saving_feed)

    @cached_property
    def curated_transactions(self) -> DataFrame:
        return curate.curate_transactions(self.t.transaction_feed)

    # Dimensions.
    @property
    def banks(self) -> DataFrame:
        return self.t.banks

    @property
    def purposes(self) -> DataFrame:
        return self.t.purposes

    # Warehouse tables.
    @cached_property
    def accountinfo(self) -> DataFrame:
        return split.split_accountinfo(self.curated_accounts)

    @cached_property
    def profileuser(self) -> DataFrame:
        return split.split_profileuser(self.curated_accounts)

    @cached_property
    def accountpayment(self) -> DataFrame:
        return split.split_accountpayment(self.curated_accounts, self.banks)

    @cached_property
    def loan(self) -> DataFrame:
        """Base loans as split from the feed, before any captured change."""
        return split.split_loan(self.curated_loans)

    @cached_property
    def savingdeposit(self) -> DataFrame:
        return split.split_savingdeposit(self.curated_savings, self.purposes)

    @cached_property
    def moneytransaction(self) -> DataFrame:
        return split.split_moneytransaction(self.curated_transactions, self.purposes)

    def transfers_since(self, start: str, end: str | None = None) -> DataFrame:
        """Warehouse transfers created from day ``start`` until before day
        ``end``; filtered on the landed column, so the range reaches the scan."""
        feed = self.t.transaction_feed.where(F.col("createDate") >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            feed = feed.where(F.col("createDate") < F.lit(end).cast("timestamp_ntz"))
        return split.split_moneytransaction(curate.curate_transactions(feed), self.purposes)

    @cached_property
    def loan_changes(self) -> DataFrame:
        return changes.daily_loan_changes(self.t.change_log)

    @cached_property
    def loan_history(self) -> DataFrame:
        """The final loan table: base rows with changes applied plus overdue versions."""
        return changes.loan_history(self.loan, self.loan_changes)
