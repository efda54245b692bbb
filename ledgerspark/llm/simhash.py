"""Near-duplicate groups by SimHash and multi-index hashing.

Fingerprints that differ in at most ``distance`` of 64 bits agree, in at least
one of ``segments`` equal parts, up to ``distance // segments`` bits.  Each
fingerprint enumerates the small Hamming ball around each of its segments and
looks its members up in a table of all segments; matches are linked if their
complete distance is small enough.  Equal fingerprints are merged before the
lookup, and links are followed to the end (connected components).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerspark.llm.components import smallest_reachable
from ledgerspark.llm.tables import read, small_side, stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2
SEED = 42
_CHUNK = 50_000  # shingles hashed at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as lower case; a shorter text is one shingle, a text without
    words has the fingerprint 0.  A bit is set if over half the shingles'
    XXH64 values have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, total, _CHUNK):
        stop = min(total, start + _CHUNK)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, stop)),
            ">u8", stop - start,
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprint_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(run, LongType())(text)


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints of the column ``fingerprint``
    (distinct values) that differ in at most ``distance`` bits; a pair may
    come more than once."""
    width = BITS // segments
    balls = [0, *(
        sum(1 << i for i in bits) for r in range(1, distance // segments + 1) for bits in combinations(range(width), r)
    )]
    parts = F.array(*(
        F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for i in range(segments)
    ))
    cut = prints.select("fingerprint", F.inline(parts))
    # Of two segments that differ, only the one with the lowest differing bit set asks for the other.
    asked = F.filter(
        F.array(*(F.lit(m).cast("bigint") for m in balls)),
        lambda m: (m == 0) | (F.col("value").bitwiseAND(m.bitwiseAND(-m)) != 0),
    )
    probes = cut.withColumn("mask", F.explode(asked)).select(
        F.col("fingerprint").alias("a"), "part", F.col("value").bitwiseXOR(F.col("mask")).alias("value")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    table = cut.withColumnRenamed("fingerprint", "b")
    return probes.join(table, ["part", "value"]).where(near & (F.col("a") != F.col("b"))).select("a", "b")


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``key``, ``fingerprint`` (signed) and ``component_id``, the smallest key
    that can be reached over links of at most ``distance`` bits.

    One row per row of ``docs``: null texts count as empty, repeated rows are
    repeated, rows without a key take part and name no component."""
    prints = stored(docs.select(key, fingerprint_column(text, shingle_words).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    links = stored(close_pairs(distinct.select("fingerprint"), distance))
    roots = smallest_reachable(links)
    ends = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    linked = ends.groupBy("root").agg(F.min("first").alias("component_id"))
    names = stored(ends.join(linked, "root").select("fingerprint", "component_id"))
    return prints.join(small_side(names), "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
