"""Positional document fingerprints from closed syncmers.

A k-mer of code points is a closed syncmer if the smallest of its inner
s-mers (by hash) stands at its left or right edge.  The choice depends on the
k-mer alone, so the same passage yields the same anchors in any document, at
any position.  A fingerprint holds, in text order, all anchors whose hashes lie
below a fixed limit, so it grows with the text and a passage that two long texts
share leaves its traces in both; short texts keep more of theirs.  Fingerprints
are compared by the anchors they share in the same order, which estimates the
share of text the documents have in common.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

K = 8  # code points of an anchor
S = 4  # code points of its inner substrings
LIMIT = 1 << 28  # anchors with 32-bit hashes below it are always kept: one in 16
ANCHORS = 128  # anchors kept at least, if the text has as many
_CHUNK = 400_000  # code points hashed at once, which bounds a task's memory
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _doubled(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of substrings of ``2 * size`` code points from those of ``size``."""
    power = np.uint64(pow(int(_BASE), size, 1 << 64))
    return h[:-size] * power + h[size:]


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and 32-bit hashes of all closed syncmers of a text."""
    if len(points) < K:
        whole = np.uint64(len(points))
        for c in points:
            whole = np.uint64((int(whole) * int(_BASE) + int(c)) & 0xFFFFFFFFFFFFFFFF)
        return np.zeros(1, np.int64), (_mix(np.array([whole])) >> np.uint64(32)).astype(np.uint32)
    h1 = points.astype(np.uint64) + np.uint64(1)
    h4 = _doubled(_doubled(h1, 1), 2)
    k_hash = _doubled(h4, 4)
    inner = _mix(h4)
    last = K - S
    low = np.minimum(inner[:-1], inner[1:])
    low = np.minimum(low[:-2], low[2:])  # minima of 4 inner substrings
    low = np.minimum(low[:-1], inner[last:])  # of all 5
    at = np.flatnonzero((inner[: len(low)] == low) | (inner[last:] == low))
    if not len(at):
        at = np.array([int(np.argmin(k_hash))])
    return at, (_mix(k_hash[at]) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str | None) -> str:
    """Eight hex digits per anchor, in text order; empty for an empty text."""
    if not text:
        return ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.empty(0, np.uint32)
    where = np.empty(0, np.int64)
    for start in range(0, max(1, len(points) - K + 1), _CHUNK):
        at, h = anchors(points[start : start + _CHUNK + K - 1])
        found, first = np.unique(np.concatenate([found, h]), return_index=True)
        where = np.concatenate([where, at + start])[first]
        kept = max(ANCHORS, int(np.searchsorted(found, LIMIT)))
        found, where = found[:kept], where[:kept]
    return found[np.argsort(where, kind="stable")].astype(">u4").tobytes().hex()


def likeness(a: str | None, b: str | None) -> float:
    """Estimated share of text in common, 0 to 1; 1 for equal fingerprints
    (two empty texts included), 0 if just one is empty."""
    a, b = a or "", b or ""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(t), ">u4").tolist() for t in (a, b))
    place = {h: i for i, h in enumerate(y)}
    shared = [h for h in x if h in place]
    if not shared:
        return 0.0
    # Each fingerprint is complete up to its own limit, so both are up to the smaller one.
    limit = min(max(LIMIT, *t) if len(t) >= ANCHORS else 1 << 32 for t in (x, y))
    chain: list[int] = []  # longest run of shared anchors that keeps the order
    for h in shared:
        if h <= limit:
            i = bisect_left(chain, place[h])
            chain[i : i + 1] = [place[h]]
    return 2 * len(chain) / (sum(h <= limit for h in x) + sum(h <= limit for h in y))


def fingerprint_column(text: Column | str) -> Column:
    """The fingerprint of a text column; null counts as empty."""

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return F.pandas_udf(run, StringType())(text)


def likeness_column(a: Column | str, b: Column | str) -> Column:
    """The likeness of two fingerprint columns."""

    def run(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(i, j) for i, j in zip(x, y)], dtype="float64")

    return F.pandas_udf(run, DoubleType())(a, b)
