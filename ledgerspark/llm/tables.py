"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import checkpoint_root
from ledgerspark.sources.tables import table_path

# Java/Spark pattern of the white space that separates words.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Rows of a join side (a few numbers each) up to which it is broadcast.
BROADCAST_ROWS = 1_000_000


# Rows a Python worker gets at once; texts are long, so Spark's default of 10,000 takes too much memory.
BATCH_ROWS = 1_000


def bound_batches(spark: SparkSession) -> None:
    option = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(option)) <= BATCH_ROWS:
        spark.conf.set(option, BATCH_ROWS)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder."""
    bound_batches(df.sparkSession)
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (already stored, narrow rows) marked for broadcast if it has at
    most ``limit`` rows; beyond that Spark plans a shuffled join."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def version(key: str = "doc_id", text: str = "text") -> Column:
    """What tells a document from others that share its key: key and text.
    Documents without a key come last in order."""
    return F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ``version`` is not in ``dropped``; rows without
    a key stay.  Texts stay in place as long as what is dropped can be broadcast."""
    dropped = stored(dropped.where("not version.unnamed").select("version").distinct())
    return docs.join(small_side(dropped), version(key, text) == dropped["version"], "left_anti")
