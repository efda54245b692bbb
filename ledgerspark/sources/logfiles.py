"""Folders of log files read as numbered lines.

Spark cuts a large file into blocks that different tasks read.  A line's number
follows from its place in its block and the number of lines in the blocks before
it, so no file has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.session import stored
from ledgerspark.sources import paths

# Only a line feed ends a line; carriage returns and outer blanks belong to the text.
OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def with_blocks(lines: DataFrame) -> DataFrame:
    """Raw lines of a text source with their file and the start of their block."""
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def numbered(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """``filePath`` (below ``folder``), ``lineNo`` (from 1) and ``line`` of the
    lines of ``with_blocks``; stores them once, as their places must not change."""
    rows = stored(lines.withColumn("at", F.monotonically_increasing_id()))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("move")
    )
    # A file's name comes as a URI, in which only "%" marks a coded character.
    name = F.regexp_replace(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    start = len(paths.without_scheme(spark, folder).rstrip("/")) + 2
    return rows.join(blocks, ["file", "block"]).select(
        F.substring(name, F.lit(start), F.length(name)).alias("filePath"), (F.col("at") + F.col("move")).alias("lineNo"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the UTF-8 files below ``folder``."""
    return numbered(spark, with_blocks(spark.read.options(**OPTIONS).text(folder)), folder)
