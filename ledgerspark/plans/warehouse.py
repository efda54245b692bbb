"""The typed warehouse as catalog tables, and the daily load into it.

A warehouse is one Spark database of managed ``USING parquet`` tables at a
location under the job's work folder, so a reset also drops their rows.  The six daily tables are partitioned
by landing day ``dt``; a load writes every landed day at once with dynamic
partition overwrite, so each day present in the input is replaced and a
retried load never appends twice.  The two dimensions and the credit history
are small, unpartitioned and seeded by an anti join on their key, which makes
seeding idempotent.

Split outputs travel between stages as header CSV (one folder per table and
day) and are read back by header name, as an exchange format other tools
can load.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerspark import schemas
from ledgerspark.operators import split
from ledgerspark.plans.views import Warehouse
from ledgerspark.session import new_work_dir, stored
from ledgerspark.sources import csvio, paths, zones

# Every warehouse table in creation order; the first three are not loaded daily.
ALL_TABLES = ("payment_type", "bank", "credithistory") + schemas.DAILY_TABLES

# Output key of each split table, used to order its rows at the sink.
SPLIT_KEYS = {
    "accountinfo": "userID",
    "profileuser": "profileID",
    "accountpayment": "accountPayID",
    "loan": "loanID",
    "savingdeposit": "savingID",
    "moneytransaction": "transID",
}

_PRIMARY_KEYS = {"payment_type": "typeID", "bank": "bankID", "credithistory": "citizenID"}


def split_columns(name: str) -> StructType:
    """Columns of a split output: the warehouse table without ``changeID``."""
    fields = [f for f in schemas.WAREHOUSE[name].fields if f.name != "changeID"]
    return StructType(fields)


def split_with_day(wh: Warehouse, name: str) -> DataFrame:
    """One split table from the curated zone, carrying the landing day."""
    if name == "accountinfo":
        return split.split_accountinfo(wh.curated_accounts, keep_day=True)
    if name == "profileuser":
        return split.split_profileuser(wh.curated_accounts, keep_day=True)
    if name == "accountpayment":
        return split.split_accountpayment(wh.curated_accounts, wh.banks, keep_day=True)
    if name == "loan":
        return split.split_loan(wh.curated_loans, keep_day=True)
    if name == "savingdeposit":
        return split.split_savingdeposit(wh.curated_savings, wh.purposes, keep_day=True)
    if name == "moneytransaction":
        return split.split_moneytransaction(wh.curated_transactions, wh.purposes, keep_day=True)
    raise KeyError(name)


def export_split(wh: Warehouse, name: str, split_root: str) -> str:
    """Write one split table as header CSV, one folder per day, ordered by its key.

    ``repartitionByRange(dt, key)`` spreads a large day over many tasks, and
    each file holds one sorted key range."""
    df = split_with_day(wh, name)
    key = SPLIT_KEYS[name]
    out = df.repartitionByRange("dt", key).sortWithinPartitions("dt", key)
    path = os.path.join(split_root, name)
    csvio.export_csv(out, path)
    return path


def read_split(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A split table read back from CSV by header name, with ``dt`` from the folder."""
    df = csvio.read_csv_by_name(spark, path, split_columns(name), extra=("dt",), coded=True)
    return df.withColumn("dt", F.col("dt").cast("date"))


class WarehouseCatalog:
    """The warehouse's tables in one Spark database at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location

    @classmethod
    def fresh(cls, spark: SparkSession) -> "WarehouseCatalog":
        """A new, empty warehouse in its own database under the work folder."""
        location = new_work_dir(spark, "warehouse")
        return cls(spark, f"banking_{uuid.uuid4().hex[:12]}", location)

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def create(self) -> None:
        """Create the database and every table that does not exist yet."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        for name in ALL_TABLES:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.WAREHOUSE[name].fields)
            daily = name in schemas.DAILY_TABLES
            extra = ", `dt` date" if daily else ""
            parts = " PARTITIONED BY (dt)" if daily else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({cols}{extra}) USING parquet{parts}"
            )

    def drop(self) -> None:
        """Reset: drop every warehouse table."""
        for name in ALL_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def seed(self, name: str, rows: DataFrame) -> None:
        """Insert the rows whose key is not stored yet; a second call adds nothing."""
        key = _PRIMARY_KEYS[name]
        cols = [f.name for f in schemas.WAREHOUSE[name].fields]
        new = rows.select(*cols).join(self.read(name).select(key), key, "left_anti")
        new.write.insertInto(self.table(name))

    def replace_day(self, name: str, df: DataFrame, day: str) -> None:
        """Replace the partition of one day by the rows of ``df``, even by none."""
        columns = ", ".join(f"`{c}`" for c in self.read(name).columns if c != "dt")
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table(name)} PARTITION (dt = DATE '{day}') SELECT {columns} FROM {{rows}}", rows=df
        )

    def replace_days(self, name: str, df: DataFrame, days: list[str] | None = None) -> None:
        """Replace the ``dt`` partitions present in ``df`` and empty those of
        ``days`` that have no rows in it; other days stay."""
        if days:
            df = stored(df)
            if empty := zones.days_without_rows(df, days):
                partitions = ", ".join(f"PARTITION (dt = DATE '{day}')" for day in empty)
                self.spark.sql(f"ALTER TABLE {self.table(name)} DROP IF EXISTS {partitions}")
        cols = self.read(name).columns
        missing = [c for c in cols if c not in df.columns]
        if missing == ["changeID"]:
            df = df.withColumn("changeID", F.lit(0).cast("bigint"))
        # Inserts into a catalog table take this mode from the session only.
        option = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(option)
        self.spark.conf.set(option, "dynamic")
        try:
            df.select(*cols).write.mode("overwrite").insertInto(self.table(name))
        finally:
            self.spark.conf.set(option, before)

    def row_counts(self, names=ALL_TABLES) -> DataFrame:
        """``(table_name, row_count)`` for ``names``, one small aggregate per table."""
        parts = [
            self.read(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def create_warehouse(spark: SparkSession, catalog: WarehouseCatalog, banks: DataFrame, purposes: DataFrame) -> DataFrame:
    """Create all tables if absent and seed the bank and purpose dimensions once."""
    catalog.create()
    catalog.seed("bank", banks)
    catalog.seed("payment_type", purposes)
    return catalog.row_counts()


def load_days(
    spark: SparkSession, catalog: WarehouseCatalog, wh: Warehouse, split_root: str, days: list[str] | None = None
) -> DataFrame:
    """Export the six split tables of ``wh`` into a new folder below
    ``split_root``, read them back by name and replace their days; of ``days``,
    those without rows are emptied."""
    split_root = os.path.join(split_root, uuid.uuid4().hex)
    for name in schemas.DAILY_TABLES:
        path = export_split(wh, name, split_root)
        if paths.has_partitions(spark, path, "dt"):
            rows = zones.on_days(read_split(spark, path, name), days)
        else:  # nothing landed, so there is no header to read
            rows = spark.createDataFrame([], catalog.read(name).schema)
        catalog.replace_days(name, rows, days)
    return catalog.row_counts(schemas.DAILY_TABLES)


class EmptyTableError(RuntimeError):
    """A loaded warehouse table has no rows."""


def check_row_counts(counts: DataFrame, path: str) -> DataFrame:
    """Quality gate: ``passed`` is ``row_count > 0``.  The rows are stored at
    ``path`` first; then an empty table raises."""
    counts.withColumn("passed", F.col("row_count") > 0).coalesce(1).write.mode("overwrite").parquet(path)
    result = counts.sparkSession.read.parquet(path)
    failed = [r["table_name"] for r in result.where("not passed").collect()]
    if failed:
        raise EmptyTableError(f"empty warehouse tables: {', '.join(failed)}")
    return result


# Jobs over the landed tables of one folder.


def _split_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    wh = Warehouse(spark, root)
    path = export_split(wh, name, new_work_dir(spark, "split"))
    return read_split(spark, path, name).drop("dt")


def split_accountinfo_job(spark: SparkSession, root: str) -> DataFrame:
    """The login table of every landed day, exported as header CSV and read back."""
    return _split_job(spark, root, "accountinfo")


def split_profileuser_job(spark: SparkSession, root: str) -> DataFrame:
    """The person table of every landed day, exported as header CSV and read back."""
    return _split_job(spark, root, "profileuser")


def split_accountpayment_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment accounts with the bank alias encoded as ``bankID``."""
    return _split_job(spark, root, "accountpayment")


def split_loan_job(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse loans with empty review and repayment fields."""
    return _split_job(spark, root, "loan")


def split_savingdeposit_job(spark: SparkSession, root: str) -> DataFrame:
    """Term deposits with the purpose encoded as ``typeID``."""
    return _split_job(spark, root, "savingdeposit")


def split_moneytransaction_job(spark: SparkSession, root: str) -> DataFrame:
    """Transfers with the purpose encoded as ``typeID`` and no payee bank."""
    return _split_job(spark, root, "moneytransaction")


def create_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """A new warehouse with seeded dimensions; row count per table."""
    wh = Warehouse(spark, root)
    catalog = WarehouseCatalog.fresh(spark)
    counts = create_warehouse(spark, catalog, wh.banks, wh.purposes)
    return counts


def load_warehouse_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed day into a new warehouse; row count per daily table."""
    wh = Warehouse(spark, root)
    catalog = WarehouseCatalog.fresh(spark)
    create_warehouse(spark, catalog, wh.banks, wh.purposes)
    return load_days(spark, catalog, wh, new_work_dir(spark, "split"))


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed day, then count and gate the six daily tables."""
    return check_row_counts(load_warehouse_day_job(spark, root), new_work_dir(spark, "row-counts"))


# Imports from header CSV.


def read_typed_csv(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Records from header CSV (columns in any order, an empty field for NULL),
    typed as the warehouse table, and the per-column count of rejected fields:
    text present that does not parse as the column's type."""
    fields = split_columns(table).fields
    as_text = StructType([StructField(f.name, StringType()) for f in fields])
    text = csvio.read_csv_by_name(spark, path, as_text, extra=(), null_value="")
    text = text.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in fields])
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields}
    rejects = text.select(
        *[F.count_if(F.col(c).isNotNull() & value.isNull()).alias(c) for c, value in typed.items()]
    ).unpivot([], list(typed), "column", "rejected")
    return text.select(*[value.alias(c) for c, value in typed.items()]), rejects


def import_credit_csv(spark: SparkSession, catalog: WarehouseCatalog, path: str) -> DataFrame:
    """Load credit records from header CSV into the warehouse's credithistory
    table (new citizens only) and return the per-column reject counts."""
    typed, rejects = read_typed_csv(spark, path, "credithistory")
    catalog.create()
    catalog.seed("credithistory", typed)
    return rejects


def import_transfer_history(spark: SparkSession, catalog: WarehouseCatalog, path: str, day: str) -> DataFrame:
    """Load historical transfers from header CSV into the warehouse's
    moneytransaction table, as landed on ``day``, and return the per-column
    reject counts.  A second import of the day replaces the first."""
    typed, rejects = read_typed_csv(spark, path, "moneytransaction")
    catalog.create()
    catalog.replace_day("moneytransaction", typed, day)
    return rejects
