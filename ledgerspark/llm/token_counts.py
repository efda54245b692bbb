"""Greedy longest-match token counts in linear time.

The vocabulary is a trie over bytes.  Where a match cannot go on, a failure
link leads to the state that remains after the pieces found so far are taken
off, and the link stores how many pieces that were.  Counting a word thus
reads each byte once and never builds a piece.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.packing import RANKS_FILE, SPLIT_PATTERN
from ledgerspark.llm.tables import read

_REMEMBERED = 200_000  # words whose counts a worker keeps


class LongestMatch:
    """Counts the pieces of greedy longest matching over ``pieces``; a byte
    that starts no piece is one piece of its own."""

    def __init__(self, pieces):
        self.next: dict[int, int] = {}  # state * 256 + byte -> state
        ends, parent = {0: False}, [(0, 0)]
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            state = 0
            for b in piece:
                to = self.next.get(state << 8 | b)
                if to is None:
                    to = self.next[state << 8 | b] = len(parent)
                    parent.append((state, b))
                    ends[to] = False
                state = to
            ends[state] = True
        self.fail, self.popped = [0] * len(parent), [0] * len(parent)
        children: dict[int, list[int]] = {}
        for state in range(1, len(parent)):
            children.setdefault(parent[state][0], []).append(state)
        queue = deque(children[0])
        while queue:
            state = queue.popleft()
            queue.extend(children.get(state, ()))
            if ends[state]:
                self.popped[state] = 1
                continue
            above, b = parent[state]
            to, n = self.fail[above], self.popped[above]
            while (step := self.next.get(to << 8 | b)) is None:
                n += self.popped[to]
                to = self.fail[to]
            self.fail[state], self.popped[state] = step, n

    def count(self, word: bytes) -> int:
        state = n = 0
        for b in word:
            while (to := self.next.get(state << 8 | b)) is None:
                n += self.popped[state]
                state = self.fail[state]
            state = to
        while state:
            n += self.popped[state]
            state = self.fail[state]
        return n


@lru_cache(maxsize=2)
def matcher(folder: str) -> tuple[LongestMatch, dict[str, int]]:
    """The automaton of the vocabulary in ``folder`` and the words counted so far."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as f:
        return LongestMatch(base64.b64decode(line.split()[0]) for line in f), {}


def token_counts(docs: DataFrame, tokenizer_dir: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens``; both are 0 for null and empty
    texts.  Columns of these names are replaced, all rows are kept."""
    words = regex.compile(SPLIT_PATTERN)

    def run(texts: pd.Series) -> pd.DataFrame:
        automaton, known = matcher(tokenizer_dir)
        rows = []
        for t in texts:
            n_words = n_tokens = 0
            for m in words.finditer(t or ""):
                word = m[0]
                n = known.get(word)
                if n is None:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    n = known[word] = automaton.count(word.encode("utf-8", "surrogatepass"))
                n_words += 1
                n_tokens += n
            rows.append((n_words, n_tokens))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    counts: Column = F.pandas_udf(run, "n_words bigint, n_tokens bigint")(text)
    own = [c for c in docs.columns if c not in ("n_words", "n_tokens")]
    return docs.select(*own, counts.alias("_counts")).select(*own, "_counts.n_words", "_counts.n_tokens")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Characters, words and greedy tokens of every document."""
    docs = read(spark, sf_dir, "documents")
    rows = docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"))
    return token_counts(rows, os.environ["TOKENIZER_DIR"]).drop("text")
