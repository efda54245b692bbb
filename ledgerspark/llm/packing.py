"""Cost-balanced packing of documents into fixed-length token sequences.

The cost of a document in a sequence is its length plus the quadratic cost of
its attention.  Documents are taken in descending order of cost and each goes
to the sequence with the lowest cost so far that still has room for it.  One
that fits nowhere whole is cut and fills the cheapest sequence with room, so
every sequence is filled to its last token.  What is left at a task's end
forms sequences whose lengths are powers of two, which need no padding.

Every task packs the documents it reads, a bounded number of tokens at a
time; nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_SEQUENCES = 256  # full sequences that are balanced against each other
PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
_LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


@lru_cache(maxsize=2)
def byte_bpe(folder: str) -> Callable[[str], list[int]]:
    """Text to ids of the byte-level BPE vocabulary in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    coder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    one_word = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        try:
            return coder.encode(text, allowed_special="all")
        except ValueError:  # the split pattern gives up on about a million white-space characters in a row
            pass
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # A run is one word, but its last character goes with the text after it.
            stop = run.end() - (run.end() < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), run.end()))
            ids += coder.encode(text[at : run.start()], allowed_special="all")
            ids += one_word.encode_ordinary(text[run.start() : stop])
            at = stop
        return ids + coder.encode(text[at:], allowed_special="all")

    return encode


def piece_cost(tokens: int) -> float:
    return tokens + tokens * tokens / SEQUENCE_TOKENS


def pack(pieces: list[tuple[int, int, int]], room: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Assigns pieces ``(document, start, length)`` to sequences with ``room``.

    Returns ``(document, start, length, sequence, offset)`` of what was placed
    and the pieces left over when all sequences are full."""
    free = np.array(room, np.int64)
    size = free.copy()
    cost = np.zeros(len(free))
    placed, left = [], []
    for document, start, length in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        while length:
            fits = np.flatnonzero(free >= length)
            if not len(fits):
                fits = np.flatnonzero(free)
                if not len(fits):
                    left.append((document, start, length))
                    break
            to = fits[np.argmin(cost[fits])]
            n = min(length, int(free[to]))
            placed.append((document, start, n, int(to), int(size[to] - free[to])))
            free[to] -= n
            cost[to] += piece_cost(n)
            start, length = start + n, length - n
    return placed, left


def _powers_of_two(n: int) -> list[int]:
    return [1 << i for i in range(n.bit_length() - 1, -1, -1) if n >> i & 1]


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, text: str = "text", key: str = "doc_id",
    encode: Callable[[str], Callable[[str], list[int]]] = byte_bpe,
) -> DataFrame:
    """One row per piece of a document: ``key``, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), the
    document's ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Each document ends in ``END_ID``; a null or empty text is that id alone.
    Repeated rows are packed each time, null keys are kept, other columns are
    left out.  ``sequence_id`` is unique over the result and the same in every
    run over the same input splits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = encode(tokenizer_dir)
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        names: dict[int, object] = {}
        ids: dict[int, np.ndarray] = {}
        pieces: list[tuple[int, int, int]] = []
        waiting = number = 0

        def closed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pieces, waiting, first
            room = [SEQUENCE_TOKENS] * (waiting // SEQUENCE_TOKENS)
            if last:
                room += _powers_of_two(waiting % SEQUENCE_TOKENS)
            placed, pieces = pack(pieces, room)
            waiting = sum(p[2] for p in pieces)
            columns = [
                pa.array([names[d] for d, *_ in placed], key_type),
                *(pa.array(c, pa.int64()) for c in (
                    [s for _, s, *_ in placed], [n for _, _, n, *_ in placed],
                )),
                pa.array([ids[d][s : s + n].tobytes() for d, s, n, *_ in placed], pa.binary()),
                *(pa.array(c, pa.int64()) for c in (
                    [len(ids[d]) for d, *_ in placed], [first + q for *_, q, _ in placed], [o for *_, o in placed],
                )),
            ]
            first += len(room)
            kept = {p[0] for p in pieces}
            for d in [d for d in ids if d not in kept]:
                del ids[d], names[d]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for name, value in zip(batch.column(0), batch.column(1)):
                ids[number] = np.array([*tokenize(value.as_py() or ""), END_ID], "<u4")
                names[number] = name.as_py()
                n = len(ids[number])
                pieces += [(number, s, min(SEQUENCE_TOKENS, n - s)) for s in range(0, n, SEQUENCE_TOKENS)]
                waiting += n
                number += 1
                if waiting >= GROUP_SEQUENCES * SEQUENCE_TOKENS:
                    yield from closed(last=False)
        if waiting:
            yield from closed(last=True)

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES}")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed; the ids of each piece as a checksum."""
    pieces = pack_documents(read(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
