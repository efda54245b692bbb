"""Raw and curated zones: Parquet datasets partitioned by landing day ``dt``.

Writers order rows by key at the sink only: ``repartitionByRange(dt, key)``
splits a large day over many tasks (no single task per day) and each output
file holds a contiguous, sorted key range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.session import stored
from ledgerspark.sources import paths


def on_days(df: DataFrame, days: Iterable[str] | None) -> DataFrame:
    """The rows landed on ``days`` (all rows if None); prunes day partitions."""
    return df if days is None else df.where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))


def days_without_rows(df: DataFrame, days: Iterable[str]) -> list[str]:
    present = {str(r["dt"]) for r in df.select("dt").distinct().collect()}
    return [d for d in days if str(d) not in present]


def overwrite_days(df: DataFrame, path: str, key: str | None = None, days: Iterable[str] | None = None) -> None:
    """Replace the ``dt`` partitions present in ``df`` and empty those of
    ``days`` that have no rows in it; other days stay."""
    if days:
        df = stored(df)
        for day in days_without_rows(df, days):
            partition = f"{path}/dt={day}"
            if paths.exists(df.sparkSession, partition):
                df.drop("dt").limit(0).write.mode("overwrite").parquet(partition)
    out = _ordered(df, key)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )


def append_days(df: DataFrame, path: str) -> None:
    """Append rows to a ``dt``-partitioned dataset; nothing is rewritten."""
    df.write.mode("append").partitionBy("dt").parquet(path)


def read_zone(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _ordered(df: DataFrame, key: str | None) -> DataFrame:
    if key is None:
        return df
    return df.repartitionByRange("dt", key).sortWithinPartitions("dt", key)
