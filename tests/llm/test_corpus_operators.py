"""Filters, duplicates, mixing, toxicity and the pipeline on small made-up corpora."""

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerspark.llm import components, exact_dedup, mixing, simhash, toxicity
from ledgerspark.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def judged_by_hand(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h + p), len(h), v, h + p) for h, p, v in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *((max(fits)[3], max(fits)[2]) if fits else (None, "allow")))


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("com", "", "block"), ("b.com", "/é", "allow")]
    urls = [None, "", "a.org/x", "http://a.org", "http://A.ORG/", "https://w.a.org/x?q", "x://a.org/x/yz#f", "http://ba.org/x"]
    urls += ["http://com", "http://b.com/é1", "http://b.com/e", "http://?", "http://a.org/x", "http://a.org/x"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for listed in (rules, []):
        got = judge_urls(pages, spark.createDataFrame(listed, "host string, path string, verdict string")).collect()
        assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == [
            (i, *judged_by_hand(u, listed)) for i, u in enumerate(urls)
        ]


def test_columns_may_have_any_names(spark):
    """Columns named like an operator's own working columns come through unchanged."""
    names = "best page short digest full document copies size target col count label last_step _of _source _draw".split()
    docs = spark.createDataFrame(
        [(i, "a b c", "en", f"s{i % 2}", 5, "http://a.org/x", *([i] * len(names))) for i in range(6)],
        f"{DOCS}, url string, {', '.join(n + ' int' for n in names)}",
    )
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    for listed in (rules, rules.where("false")):
        judged = judge_urls(docs, listed)
        assert judged.columns == [*docs.columns, "host", "path", "rule", "verdict"]
        assert {tuple(r[n] for n in names) for r in judged.collect()} == {(i,) * len(names) for i in range(6)}
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    for _, stage in corpus_pipeline.STAGES[1:3]:
        assert set(stage(spark, docs, "").collect()) <= set(docs.collect())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 150), (150, 200)]
    got = dict(components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}, 200: 150}
    assert components.smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("segments", [2, 4])
def test_close_pairs_are_complete(spark, segments):
    rnd = random.Random(segments)
    prints = {rnd.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        prints.update(p ^ sum(1 << b for b in rnd.sample(range(64), n)) for n in (1, 2, 3, 4))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    want = {frozenset((signed(a), signed(b))) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 3}
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    got = simhash.close_pairs(table, 3, segments).collect()
    assert {frozenset(r) for r in got} == want


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(2000))
    texts = [long, long + " end", None, "", " \n", "One Two", "one two", "three", long.upper()]
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)] + [(5, long), (None, "three")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(5, 5), (6, 5), (7, 7), (8, 7), (9, 7), (10, 10), (11, 10), (12, 12), (13, 5), (None, 12)}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_exact_duplicates_of_odd_rows(spark):
    texts = ["a  b", "a\nb", "a b ", None, "", "c", "a b"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "c"), (None, "a b"), (None, "d")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicates(docs).collect()), key=str)
    assert got == sorted([
        (0, 0, 4, True), (1, 0, 4, False), (2, 2, 1, True), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 2, True),
        (6, 0, 4, False), (None, 0, 4, False), (None, None, 1, True),
    ], key=str)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 2, 3, 5, None, None]
    assert exact_dedup.duplicates(docs.where("false")).count() == 0


def test_merged_filters_lose_no_count(spark):
    rnd = random.Random(2)
    values = [rnd.choice([rnd.getrandbits(63), -rnd.getrandbits(63), 5, -5]) for _ in range(400)]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(7)
    for bits in (0, 3, 9):
        got = [r[0] for r in exact_dedup.repeated_fingerprints(table, bits).collect()]
        assert sorted(got) == sorted(v for v in set(values) if values.count(v) > 1)


def targets_by_hand(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    rnd = random.Random(4)
    source = lambda: rnd.choice(["a"] * 12 + ["b", "c", "d", "é", None])
    rows = [(i, " ".join("x" * rnd.randint(1, 300)), "en", source(), 0) for i in range(1500)]
    rows += [(9000, None, None, "empty", None), (None, "one two", "en", "b", 1), (9001, "only", "en", "single", 4)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.with_copies(docs).toPandas()
    got["source"] = got["source"].where(got["source"].notna(), None)
    sizes, taken = {}, {}
    for r in got.itertuples():
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    want = targets_by_hand(sizes, (3, 1, 2), 1.5, 2)
    for r in got.itertuples():
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 1 + 0.01 * want[s] for s in sizes), (taken, want)
    again = mixing.with_copies(docs.repartition(5)).toPandas()
    assert dict(zip(again["doc_id"].fillna(-1), again["copies"])) == dict(zip(got["doc_id"].fillna(-1), got["copies"]))
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.with_copies(docs.where("false")).count() == 0


def test_sources_of_mostly_null_texts_meet_their_targets(spark):
    rows = [(i, "w " * 12 if i % 40 == 0 else None, "en", f"s{i % 3}", 0) for i in range(12_000)]
    found = mixing.with_copies(spark.createDataFrame(rows, DOCS)).groupBy("source").agg(
        F.first("source_size"), F.first("target"), F.sum(F.col("size") * F.col("copies"))
    )
    assert {s: (size, round(target), abs(taken - target) <= 24) for s, size, target, taken in found.collect()} == {
        "s0": (1200, 2400, True), "s1": (1200, 1000, True), "s2": (1200, 2000, True)
    }


@pytest.mark.parametrize("most", [1, 2, 5])
def test_rates_are_tilted_by_size(spark, most):
    """The solved rates meet the target, and the odds of a document grow with its size."""
    counts = {(s, size): 1 + size % 7 for s in "ab" for size in (0, 1, 3, 10, 50, 400, 9000)}
    sizes = spark.createDataFrame([(s, size, n) for (s, size), n in counts.items()], "source string, size long, n long")
    totals = {s: sum(size * n for (t, size), n in counts.items() if t == s) for s in "ab"}
    goals = {"a": 0.3 * totals["a"], "b": 0.97 * most * totals["b"]}
    targets = spark.createDataFrame([(s, totals[s], 40, goals[s]) for s in "ab"], "source string, source_size long, documents long, target double")
    solved = {r.source: r for r in mixing.balanced(sizes, targets, most).collect()}
    base = min(1, most / 2)
    for s, sign in (("a", -1), ("b", 1)):
        rate = lambda size: most / (1 + (most / base - 1) * math.exp(-solved[s].tilt * size / solved[s].mean_size))
        assert sign * solved[s].tilt > 0 and rate(0) == pytest.approx(base)
        assert sum(n * size * rate(size) for (t, size), n in counts.items() if t == s) == pytest.approx(goals[s], rel=1e-5)


def corpus(n=900):
    """Made-up documents in two invented languages with insults of their own; odd ids are toxic."""
    rnd = random.Random(6)
    docs, labels = [], []
    for i in range(n):
        bad = i % 9 == 1
        word = lambda: "".join(rnd.choice("bdfgklmnprst") + rnd.choice("aeiou") for _ in range(rnd.randint(1, 4)))
        said = [word() for _ in range(rnd.randint(20, 200))]
        if bad:
            for _ in range(rnd.randint(1, 4)):
                said.insert(rnd.randrange(len(said)), rnd.choice(["idiot", "scum"] if i % 2 else ["zwonk" + word(), "qyff" + word()]))
        docs.append((i, " ".join(said), "en", f"s{i % 3}", 0))
        labels.append((i, int(bad)))
    return docs, labels


def test_toxicity_on_held_out_documents(spark):
    rows, marks = corpus()
    docs = spark.createDataFrame([*rows, (5000, None, None, None, None), (5001, "", "", "", 0), (None, "scum", "en", "s", 4)], DOCS)
    labels = spark.createDataFrame([*marks, (None, 1), (5000, None)], "doc_id long, toxic int")
    known = toxicity.learnable(labels)
    got = toxicity.toxicity_scores(docs, known).toPandas()
    assert len(got) == len(rows) + 3 and got["score"].between(0, 1).all()
    score = dict(zip(got["doc_id"].fillna(-1), got["score"]))
    held = [r.doc_id for r in labels.where(toxicity.held_out()).collect() if r.doc_id < 5000]
    wrong = [i for i in held if (score[i] >= toxicity.REJECT_AT) != bool(marks[i][1])]
    assert len(held) > 200 and len(wrong) <= 0.01 * len(held), wrong
    assert score[5000] == score[5001] < 0.1 and score[-1] > toxicity.REJECT_AT


def test_rare_toxic_word_is_found_among_many_common_ones(spark):
    # Made up: 2,000 words that all texts share, one that a third of the toxic
    # texts add, and one that only copies of a single toxic text hold.
    rnd, letters = random.Random(8), "abcdefghij"
    common = [f"{a}{b}{c}{d}xy" for a in "ab" for b in letters for c in letters for d in letters]
    text = lambda: " ".join(rnd.sample(common, len(common)))
    rows = [(text() + " grumblefix" * (i < 10), int(i < 30)) for i in range(150)] + [(text() + " wortling", 1)] * 20
    assert [t.rstrip(" +") for t in toxicity.find_voters(spark.createDataFrame(rows, "text string, toxic int"))] == ["grum"]


def test_toxic_words_of_many_languages_are_all_learnt(spark):
    # Made up: 100 toxic words, each of which 12 of 4,800 texts hold.
    rnd, letters = random.Random(9), "bcdfghjklm"
    word = lambda: "".join(rnd.choice("npqrstvwxz") + rnd.choice("aeiou") for _ in range(3))
    bad = [f"{a}o{b}urk" for a in letters for b in letters]
    rows = [(i, " ".join(word() for _ in range(30)) + (f" {bad[i % 100]}" if i < 1200 else ""), "en", "s", 0) for i in range(4800)]
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([(i, int(i < 1200)) for i in range(4800) if i % 3], "doc_id long, toxic int")
    learnt = toxicity.find_voters(docs.join(known, "doc_id").select("text", "toxic"))
    assert all(any(w.startswith(t.rstrip(" +")) for t in learnt) for w in bad)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, known).collect()}
    wrong = [i for i in range(0, 4800, 3) if (scores[i] >= toxicity.REJECT_AT) != (i < 1200)]
    assert len(wrong) <= 16, wrong


def test_texts_that_share_an_id_are_judged_one_by_one(spark, tmp_path):
    rows, marks = corpus(300)
    texts = [rows[i][1] for i in (1, 2, 3, 4)]  # the first is toxic
    shared = [(7000, t, "en", "s0", 0) for t in texts] + [(7001, texts[1], "en", "s0", 0)] * 2 + [(7002, texts[2].upper(), "en", "s0", 0)]
    docs = spark.createDataFrame([r for r in rows if r[0] not in (1, 2, 3, 4)] + shared, DOCS)
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
    kept = [(r.doc_id, r.text) for r in docs.where("doc_id >= 7000").collect()]
    assert sorted(kept) == sorted((7000, t) for t in texts[1:])


def test_toxicity_without_labels_or_documents(spark):
    rows, _ = corpus(60)
    docs = spark.createDataFrame(rows, DOCS)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, none).collect()}
    assert score[1] > score[0]
    assert toxicity.toxicity_scores(docs.where("false"), none).count() == 0


def test_pipeline_stages(spark, tmp_path):
    rows, marks = corpus(300)
    rows += [(1000 + i, rows[0][1] + " ", "en", "s0", 0) for i in range(30)] + [(2000, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert len(corpus_pipeline.STAGES) == 5 and os.environ["TOKENIZER_DIR"]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns and 0 < kept.count()
        assert kept.select("doc_id").subtract(before.select("doc_id")).isEmpty()
    assert kept.where("doc_id > 1000 and doc_id < 2000").count() <= 2
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
