"""Exact duplicates of whole texts.

Every task counts the 64-bit fingerprints of its texts in a counting quotient
filter: the leading bits of a fingerprint (the quotient) name a block, whose
remainders are kept sorted with a count each.  Filters of different tasks are
merged block by block, by their sorted remainders, without loss.  Only texts
whose fingerprint has a count above one are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import SPACE, read, small_side, stored, version, without

_FLUSH = 1_000_000  # fingerprints a task holds before it writes a filter
_BLOCK = 1_000_000  # fingerprints in a block of the merged filter, about


def normalised(text: Column | str) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def counted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with their summed counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
    return values[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def repeated_fingerprints(prints: DataFrame, quotient_bits: int) -> DataFrame:
    """The values of ``fingerprint`` that occur more than once."""
    rest = 64 - quotient_bits
    low = np.uint64((1 << rest) - 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks(values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            quotients = (values >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(values), np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(quotients)) + 1), len(values)]
            spans = [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]
            return pa.RecordBatch.from_arrays([
                pa.array([quotients[a] for a, _ in spans], pa.int64()),
                pa.array([(values[a:b] & low).tobytes() for a, b in spans], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
            ], names=["block", "remainders", "counts"])

        held, size = [np.empty(0, np.uint64)], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            size += len(held[-1])
            if size >= _FLUSH:
                yield blocks(*counted(np.concatenate(held), np.ones(size, np.int64)))
                held, size = [np.empty(0, np.uint64)], 0
        yield blocks(*counted(np.concatenate(held), np.ones(size, np.int64)))

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        values, counts = counted(
            np.frombuffer(b"".join(parts["remainders"]), np.uint64), np.frombuffer(b"".join(parts["counts"]), np.int64)
        )
        quotient = np.uint64(int(parts["block"].iloc[0]) << rest)
        return pd.DataFrame({"fingerprint": (values[counts > 1] | quotient).view(np.int64)})

    filters = prints.select("fingerprint").mapInArrow(fill, "block bigint, remainders binary, counts binary")
    return filters.groupBy("block").applyInPandas(merge, "fingerprint bigint")


def duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``keep_id`` (the smallest key among equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null texts count as empty.  A row that repeats both key and text comes back
    once, but counts each time; a null key is kept only if no equal text has one."""
    texts = docs.select(key, normalised(text).alias("_text")).withColumn("fingerprint", F.xxhash64("_text"))
    digest = F.sha2("_text", 256).alias("text_sha256")
    rows = stored(texts.select(key, "fingerprint", digest))
    blocks = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // _BLOCK)
    repeated = stored(repeated_fingerprints(rows, blocks.bit_length()))
    # Grouping by the text itself compares bytes; each task first merges its own equal texts.
    groups = (
        texts.join(small_side(repeated), "fingerprint", "left_semi")
        .groupBy("_text").agg(F.min(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(digest, "keep_id", "group_size")
    )
    found = rows.select(key, "text_sha256").distinct().join(small_side(stored(groups)), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col(key)).otherwise(F.col("keep_id"))
    return found.select(
        key, keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col(key).eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts; rows without a key
    stay.  Documents with one key but different texts are different documents;
    rows that repeat key and text are reduced to one in a step of their own."""
    rows = docs.select(version(key, text).alias("version"), F.col(text).alias("text"))
    kept = without(docs, duplicates(rows, "text", "version").where("not kept"), key, text)
    again = stored(rows.groupBy("version").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and not version.unnamed").select("version"))
    if again.isEmpty():
        return kept
    same = version(key, text) == again["version"]
    first = kept.join(small_side(again), same).groupBy("version").agg(F.first(F.struct(*docs.columns)).alias("document"))
    return kept.join(small_side(again), same, "left_anti").unionByName(first.select("document.*"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group, size and surviving row of every document's text."""
    return duplicates(read(spark, sf_dir, "documents"))
