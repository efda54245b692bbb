"""Passages that repeat word for word, found by seed and extend.

A passage of ``window`` words is represented by the smallest hash among its
runs of ``seed_words`` words, its anchor, so equal passages have equal anchors.
Neighbouring passages with the same anchor form a part of the document.
Documents are joined on anchors; each anchor that occurs again is then extended
to both sides: parts that are equal as a whole repeat as a whole, and parts that
only overlap are compared passage by passage.  Joined up, what repeats gives
the maximal repeats of at least ``window`` words.

Everything is counted in groups.  No pair of occurrences is ever formed, so a
passage that a third of all documents share costs one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read, small_side, stored

WINDOW = 35  # words of the shortest repeat
SEED_WORDS = 12  # words of an anchor
_CHUNK = 1 << 21  # bytes hashed at once, about
_ROWS = 1 << 13  # windows compared at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    gap = _SPACES[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + _CHUNK)))
        begin, end = starts[at], starts[stop] if stop < len(starts) else len(data)
        own = starts[at:stop] - begin
        place = np.arange(end - begin) - np.repeat(own, np.diff(own, append=end - begin))
        letters = _mix((place.astype(np.uint64) << np.uint64(8)) + data[begin:end] + np.uint64(1))
        letters[gap[begin:end]] = 0
        found.append(_mix(np.add.reduceat(letters, own)))
        at = stop
    return np.concatenate(found)


class Passages:
    """Hashes of any runs of words of one text."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        powers = np.cumprod(np.full(n + 1, _BASE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:n])])
        self.back = np.cumprod(np.full(n + 1, _INVERSE))

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(np.uint64))


def smallest_run(text: str | None, size: int) -> int:
    """The smallest hash among a text's runs of ``size`` words, which copies of
    the text mostly share; a shorter text is one run."""
    words = word_hashes(text)
    first = np.arange(max(1, len(words) - size + 1))
    return int(Passages(words).hashes(first, np.minimum(first + size, len(words))).min())


def parts(text: str | None, window: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Per part of a text: its first word, its number of windows, its anchor
    and the hash of all its words."""
    words = word_hashes(text)
    total = len(words) - window + 1
    if total < 1:
        return (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))
    passages = Passages(words)
    runs = np.arange(len(words) - seed_words + 1)
    seeds = passages.hashes(runs, runs + seed_words)
    views = np.lib.stride_tricks.sliding_window_view(seeds, window - seed_words + 1)
    anchor = np.concatenate([views[i : i + _ROWS].argmin(1) for i in range(0, total, _ROWS)]) + np.arange(total)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(start, append=total)
    return start, count, seeds[anchor[start]], passages.hashes(start, start + count + window - 1)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_spans(
    docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW, seed_words: int = SEED_WORDS
) -> DataFrame:
    """``id``, ``version`` (a hash of the text) and ``marks`` of each document
    that holds a repeat.  A mark is a word number ``start`` and a bit pattern:
    bit i stands for a repeated window that begins i words later."""
    if not 0 <= window - seed_words < 63:
        raise ValueError("seed_words must be at most window and more than window - 63")
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "version", "start", "windows", "anchor", "part"]
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                few = batch.slice(at, 100)
                own = [parts(t.as_py(), window, seed_words) for t in few.column(2)]
                start, count, anchor, part = (np.concatenate(c) for c in zip(*own))
                row = pa.array(np.repeat(np.arange(len(own)), [len(o[0]) for o in own]))
                columns = [few.column(0).take(row), few.column(1).take(row), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, _long(anchor), _long(part)], names=names)

    seeds = stored(rows.mapInArrow(cut, f"id {kind}, version bigint, start int, windows int, anchor bigint, part bigint"))
    again = stored(seeds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    met = stored(seeds.join(small_side(again), "anchor"))
    distinct = stored(met.groupBy("anchor", "part").agg(
        F.count(F.lit(1)).alias("n"), F.first("windows").alias("windows"), F.min(F.struct("id", "version", "start")).alias("at")
    ))
    whole = distinct.where("n > 1").select("anchor", "part", F.expr("shiftleft(1L, windows) - 1").alias("mask"))

    # Different parts with one anchor: compare the windows of one occurrence of each.
    varied = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select("anchor"))
    asked = distinct.join(small_side(varied), "anchor").groupBy(F.col("at.id").alias("of"), F.col("at.version").alias("of_version")).agg(
        F.collect_list(F.struct("at.start", "windows", "anchor", "part", "n")).alias("asked")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "part", "n", "shift", "passage"]
        for batch in batches:
            for at in range(batch.num_rows):
                text_, own = batch.column(0)[at].as_py(), batch.column(1)[at].values
                start, count = (own.field(c).to_numpy() for c in ("start", "windows"))
                part = np.repeat(np.arange(len(start)), count)
                shift = np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
                first = start[part] + shift
                passage = Passages(word_hashes(text_)).hashes(first, first + window)
                same = [own.field(c).take(pa.array(part)) for c in names[:3]]
                yield pa.RecordBatch.from_arrays([*same, pa.array(shift.astype(np.int32)), _long(passage)], names=names)

    one_each = rows.join(asked, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))).select("text", "asked")
    windows = stored(one_each.mapInArrow(compare, "anchor bigint, part bigint, n bigint, shift int, passage bigint"))
    common = windows.groupBy("anchor", "passage").agg(F.sum("n").alias("times")).where("times > 1").select("anchor", "passage")
    partly = (
        windows.where("n = 1").join(small_side(stored(common)), ["anchor", "passage"])
        .groupBy("anchor", "part").agg(F.bit_or(F.expr("shiftleft(1L, shift)")).alias("mask"))
    )
    masks = stored(whole.unionByName(partly))
    return met.join(small_side(masks), ["anchor", "part"]).groupBy("id", "version").agg(
        F.collect_set(F.struct("start", "mask")).alias("marks")
    )


def without_repeats(
    docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW, seed_words: int = SEED_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``: the words outside
    repeats, joined by single spaces.  Columns of these names are replaced.

    A repeat is a run of at least ``window`` words each of which lies in a
    window of ``window`` words that also begins elsewhere, in another document
    or in the same one; every occurrence goes, the first included.  Null texts
    have no words.  Repeated rows are repeats of each other; rows may share a
    key, or have none, whatever their texts."""
    spans = repeated_spans(docs, text, key, window, seed_words)

    def remove(texts: pd.Series, starts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        out = []
        for said, start, mask in zip(texts, starts, masks):
            words = (said or "").encode("utf-8", "surrogatepass").split()
            n = len(words)
            if start is not None:
                mark, shift = np.nonzero(mask[:, None] >> np.arange(63) & 1)
                edges = np.bincount(start[mark] + shift, minlength=n + 1)
                edges[window:] -= edges[:-window]
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:n]) == 0)]
            out.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    result = F.pandas_udf(remove, "n_words bigint, n_removed bigint, kept string")
    own = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    rows = docs.select(
        F.struct(*own).alias("document"), F.col(text).alias("said"), F.col(key).alias("own_key"), F.xxhash64(text).alias("own_version")
    )
    joined = rows.join(spans, F.col("own_key").eqNullSafe(F.col("id")) & (F.col("own_version") == F.col("version")), "left")
    return joined.select("document", result("said", "marks.start", "marks.mask").alias("result")).select("document.*", "result.*")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many of them stand in repeats, and a digest of the rest."""
    found = without_repeats(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
