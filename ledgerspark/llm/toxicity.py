"""Toxicity scores by weak supervision.

Many weak voters look at a text: words and word beginnings that labelled toxic
texts share, a short list of common insults, and a few patterns.  A generative
label model over all documents estimates how often each voter speaks up in
toxic and in clean texts and how strongly voters repeat each other.  A linear
classifier is then trained on the labels that this model finds most likely.

Texts are read once for their votes; every later step works on the counts of
distinct vote patterns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from ledgerspark.llm.repeats import smallest_run
from ledgerspark.llm.tables import read, small_side, stored

SAMPLE_ROWS = 20_000  # labelled texts, at most, in which voters are sought
COPY_WORDS = 5  # words of the run by which copies of a labelled text are told
MIN_SHARE = 0.01  # of the toxic texts that a voter must occur in
MIN_EVIDENCE = 11.0  # log-likelihood gain of a voter over the base rate
ROUNDS = 8  # of the label model
REJECT_AT = 0.7
OFTEN = 1200  # characters per word, at most, for a beginning to occur often

# Common insults, as whole words.
INSULTS = (
    "idiot", "moron", "stupid", "scum", "loser", "trash", "pathetic", "worthless", "disgusting", "clown", "imbecile",
    "dumb", "bastard", "bitch", "asshole", "dummkopf", "arschloch", "idiota", "imbécile", "connard", "estúpido", "cabrón",
)
PATTERNS = ("!!", "??", "**", "@#", "you are", "shut up")

_WORDS = re.compile(r"[^\W\d_]+")


def _often(times: int, text: str) -> bool:
    return times >= 2 and times * OFTEN >= len(text)


def beginnings(text: str | None) -> set[str]:
    """Terms of a text: beginnings of 4 to 6 letters of its words, the same
    ending in ``+`` if they occur often, and short words whole, ending in a space."""
    text = (text or "").lower()
    found: Counter[str] = Counter()
    for word, times in Counter(_WORDS.findall(text)).items():
        for n in (4, 5, 6):
            if len(word) >= n:
                found[word[:n]] += times
        if len(word) <= 6:
            found[word + " "] += times
    return {*found, *(t + "+" for t, n in found.items() if t[-1] != " " and _often(n, text))}


def find_voters(sample: DataFrame) -> list[str]:
    """The word beginnings that tell toxic from clean best in ``sample``
    (``text``, ``toxic``); of two that begin alike, the better one.

    Copies of a text, slightly edited ones too, mostly share the run of words
    with the smallest hash and count once: the words of a single text are no
    evidence.  There are as many voters as the sample gives evidence for."""

    def smallest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: str(smallest_run(t, COPY_WORDS)))

    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(beginnings(t)))

    split = F.pandas_udf(terms, ArrayType(StringType()))
    anchored = sample.withColumn("anchor", F.pandas_udf(smallest, StringType())("text"))
    sample = stored(anchored.groupBy("toxic", "anchor").agg(F.min("text").alias("text")))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    a, b, share = F.col("toxic_texts"), F.col("clean_texts"), F.col("share")
    base = toxic / (toxic + clean)
    clean_part = F.when(b > 0, b * F.log((1 - share) / (1 - base))).otherwise(0.0)
    scored = (
        sample.select("toxic", F.explode(split("text")).alias("term")).groupBy("term")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic_texts"), F.count_if(F.col("toxic") == 0).alias("clean_texts"))
        .where(a >= max(2, MIN_SHARE * toxic)).withColumn("share", a / (a + b))
        .where(share >= 0.8).select("term", (a * F.log(share / base) + clean_part).alias("gain"))
        .where(F.col("gain") >= MIN_EVIDENCE).collect()
    )
    chosen: list[str] = []
    for term, _ in sorted(scored, key=lambda r: (-r["gain"], len(r["term"]), r["term"])):
        alike = lambda other: _letters(other).startswith(_letters(term)) or _letters(term).startswith(_letters(other))
        if not any(map(alike, chosen)):
            chosen.append(term)
    return chosen


def _letters(term: str) -> str:
    return term.rstrip(" +")


def votes_column(text: Column | str, voters: list[list[str]]) -> Column:
    """A bit string, lowest bit first: bit i is set if the text has one of the
    terms ``voters[i]``, written as in ``beginnings``; the following bits are
    ``PATTERNS``."""
    width = (len(voters) + len(PATTERNS) + 7) // 8
    entries: dict[str, list[tuple[int, str]]] = {}
    for i, terms in enumerate(voters):
        for term in terms:
            entries.setdefault(_letters(term), []).append((1 << i, term[-1]))

    def run(texts: pd.Series) -> pd.Series:
        import ahocorasick

        search = ahocorasick.Automaton()
        for letters in entries:
            search.add_word(letters, letters)
        search.make_automaton()

        def vote(text: str | None) -> bytes:
            text = (text or "").lower()
            found = sum(1 << len(voters) + i for i, p in enumerate(PATTERNS) if p in text)
            times: Counter[tuple[str, bool]] = Counter()
            for end, letters in search.iter(text):
                start = end + 1 - len(letters)
                if not start or not text[start - 1].isalpha():
                    times[letters, end + 1 == len(text) or not text[end + 1].isalpha()] += 1
            for letters, _ in times:
                for bit, kind in entries[letters]:
                    if kind == " ":
                        speaks = (letters, True) in times
                    else:
                        speaks = kind != "+" or _often(times[letters, True] + times[letters, False], text)
                    found |= bit * speaks
            return found.to_bytes(width, "little")

        return texts.map(vote)

    return F.pandas_udf(run, BinaryType())(text)


@dataclass
class LabelModel:
    """How often voters speak up in toxic and clean texts, and how they repeat each other."""

    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    overlap: np.ndarray  # per voter, its strongest correlation with another among toxic texts
    silent: float  # log-likelihood ratio of a text in which no term is found

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of toxic per row of 0/1 ``votes``.  Voters that are
        silent abstain (each knows one language at most), unless all are.  The
        strongest vote counts in full, the others less the more they repeat it."""
        spoken = votes * np.log(self.toxic / self.clean)
        first = spoken.max(1, initial=0)
        evidence = first + ((spoken - first[:, None] * (spoken == first[:, None])) / (1 + self.overlap)).sum(1)
        evidence += np.where(_any_term(votes), 0, self.silent)
        return 1 / (1 + np.exp(-np.clip(np.log(self.prior / (1 - self.prior)) + evidence, -30, 30)))


def _unpacked(patterns: pd.Series, voters: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(patterns), np.uint8).reshape(len(patterns), -1)
    return np.unpackbits(rows, axis=1, count=voters, bitorder="little").astype(float)


def _any_term(votes: np.ndarray) -> np.ndarray:
    return votes[:, : votes.shape[1] - len(PATTERNS)].any(1)


def fit_label_model(patterns: DataFrame, voters: int) -> LabelModel:
    """Expectation maximisation over ``votes``, ``toxic`` (null: unknown) and
    the number ``n`` of documents with them.  Tasks send sums, never rows."""

    shape = (2, voters + 2, voters + 2)  # per class: all texts, each voter, any term

    def sums(model: LabelModel | None) -> np.ndarray:
        def run(parts):
            total = np.zeros(shape)
            for part in parts:
                votes, n = _unpacked(part["votes"], voters), part["n"].to_numpy(float)
                known = part["toxic"].to_numpy(float)
                guess = np.zeros(len(n)) if model is None else model.posterior(votes)
                n = np.where(np.isnan(known), n * (model is not None), n)
                share = np.where(np.isnan(known), guess, known)
                x = np.hstack([np.ones((len(n), 1)), votes, _any_term(votes)[:, None]])
                total += np.stack([(x * (n * s)[:, None]).T @ x for s in (1 - share, share)])
            yield pd.DataFrame({"total": [total.tobytes()]})

        parts = patterns.coalesce(64).mapInPandas(run, "total binary").collect()
        return sum((np.frombuffer(r[0]).reshape(shape) for r in parts), np.zeros(shape))

    model = None
    for _ in range(ROUNDS):
        clean, toxic = sums(model)
        if model is None and not toxic[0, 0]:  # no labels: an insult is likely, a pattern says nothing
            rates = np.where(np.arange(voters) < voters - len(PATTERNS), 0.1, 0.01)
            model = LabelModel(0.1, rates, np.full(voters, 0.01) * np.where(rates > 0.05, 0.01, 1), np.zeros(voters), -2.0)
            continue
        rate = [(m[0, 1:-1] + 0.01) / (m[0, 0] + 1) for m in (clean, toxic)]
        none = [(m[0, 0] - m[0, -1] + 0.5) / (m[0, 0] + 1) for m in (clean, toxic)]
        spread = np.sqrt(rate[1] * (1 - rate[1]))
        correlation = (toxic[1:-1, 1:-1] / (toxic[0, 0] + 1e-9) - np.outer(rate[1], rate[1])) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 0)
        prior = np.clip((toxic[0, 0] + 1) / (toxic[0, 0] + clean[0, 0] + 2), 1e-4, 0.5)
        model = LabelModel(prior, rate[1], rate[0], np.clip(correlation, 0, 1).max(1, initial=0), float(np.log(none[1] / none[0])))
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1) for every row of ``docs``.

    ``labels`` (``key``, ``toxic``) holds all that may be learnt from; it may be
    empty.  Null texts count as empty and get a score like any text without
    votes; repeated rows are repeated; null keys are scored but have no label."""
    known = labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = stored(known.orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS))
    sample = stored(docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "toxic"))
    found = find_voters(sample)
    listed = [w + " " for w in INSULTS if not any((w + " ").startswith(t) for t in found)]
    voters = [*([t] for t in found), listed]
    width = len(voters) + len(PATTERNS)

    votes = stored(docs.select(key, votes_column(text, voters).alias("votes")))
    patterns = stored(votes.join(known, key, "left").groupBy("votes", "toxic").agg(F.count(F.lit(1)).alias("n")))
    if patterns.isEmpty():
        return votes.select(key, F.lit(0.0).alias("score"))
    model = fit_label_model(patterns, width)

    def posterior(v: pd.Series) -> pd.Series:
        return pd.Series(model.posterior(_unpacked(v, width)))

    def spoken(v: pd.Series) -> pd.Series:
        votes = _unpacked(v, width)
        return pd.Series(list(np.hstack([votes, _any_term(votes)[:, None]])))

    likely = F.pandas_udf(posterior, "double")
    features = array_to_vector(F.pandas_udf(spoken, "array<double>")("votes")).alias("features")
    distinct = stored(patterns.groupBy("votes").agg(F.sum("n").alias("n")))
    rows = distinct.withColumn("p", likely("votes"))
    train = rows.select(features, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight")),
    )).alias("row")).select("features", "row.*")
    classifier = LogisticRegression(weightCol="weight", regParam=1e-5, standardization=False).fit(train)
    scored = classifier.transform(distinct.select("votes", features)).select(
        "votes", vector_to_array("probability")[1].alias("score")
    )
    return votes.join(small_side(stored(scored)), "votes").select(key, "score")


def held_out(key: Column | str = "doc_id") -> Column:
    """One third of the documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def learnable(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out()).select("doc_id", "toxic")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scores = toxicity_scores(read(spark, sf_dir, "documents"), learnable(read(spark, sf_dir, "labels")))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")
    )
