"""A table that a stream appends to and that stays in few files while it runs.

Each micro-batch writes a folder of its own, so a batch replayed after a failure
replaces its own output.  As soon as ``fan_in`` closed folders of one level have
gathered, they are merged into one folder of the next level: after ``n`` batches
readers open at most about ``fan_in * log(n)`` folders, and each row has been
rewritten ``log(n)`` times.

A folder's name states its level and the batches that it covers, and it counts
once Spark has marked it complete.  Readers skip folders that a merged one covers,
so they see each row once, also while a merge runs or after one has failed.  Merged
folders are removed one merge later, which leaves running readers time to finish;
folders of an earlier run of the stream are never removed, only skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerspark.sources import paths

FAN_IN = 10


def _name(level: int, first: int, last: int) -> str:
    return f"level{level}-{first}-{last}"


def current_folders(spark: SparkSession, path: str) -> list[tuple[int, int, int]]:
    """``(level, first batch, last batch)`` of the folders that hold the table now,
    oldest first."""
    complete = [
        tuple(map(int, name.removeprefix("level").split("-")))
        for name in paths.children(spark, path)
        if name.startswith("level") and paths.exists(spark, f"{path}/{name}/_SUCCESS")
    ]
    kept: list[tuple[int, int, int]] = []
    for level, first, last in sorted(complete, reverse=True):
        if not any(f <= first and last <= l for _, f, l in kept):
            kept.append((level, first, last))
    return sorted(kept, key=lambda folder: folder[1])


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows so far; no rows before its first batch."""
    folders = [f"{path}/{_name(*f)}" for f in current_folders(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


class BatchTable:
    """The writing side, held by the one stream that appends to ``path``."""

    def __init__(self, path: str, fan_in: int = FAN_IN):
        self.path = path
        self.fan_in = fan_in
        self._written: set[str] = set()
        self._merged: list[str] = []

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, then merge closed ones where enough have gathered."""
        self._write(rows, 0, batch_id, batch_id)
        spark, level, merged = rows.sparkSession, 0, []
        while len(full := self._closed(spark, level, batch_id)) >= self.fan_in:
            names = [f"{self.path}/{_name(*f)}" for f in full]
            together = spark.read.schema(rows.schema).parquet(*names).hint("rebalance")
            self._write(together, level + 1, full[0][1], full[-1][2])
            merged += [name for name in names if name in self._written]
            level += 1
        if merged:
            for name in self._merged:
                paths.remove(spark, name)
            self._merged = merged

    def _closed(self, spark: SparkSession, level: int, batch_id: int) -> list[tuple[int, int, int]]:
        """Folders of ``level`` whose batches can't be replayed any more."""
        return [f for f in current_folders(spark, self.path) if f[0] == level and f[2] < batch_id]

    def _write(self, rows: DataFrame, level: int, first: int, last: int) -> None:
        path = f"{self.path}/{_name(level, first, last)}"
        rows.write.mode("overwrite").parquet(path)
        self._written.add(path)
