"""Repeated passages, dataset proofs and clusters against plain versions, on made-up rows."""

import hashlib
import math
import random
from collections import Counter

import pytest

from ledgerspark.llm import centroids, merkle, repeats


def sha(text):
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def kept_by_hand(texts, window):
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        yield len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode("utf-8", "surrogatepass")


@pytest.mark.parametrize("window, seed_words", [(6, 3), (35, 12)])
def test_repeats_are_found_exactly(spark, window, seed_words):
    rnd = random.Random(window)
    word = lambda: rnd.choice(["a", "bb", "Ccc", "é", "🙂", "x" * 40, "\xa0", "1"])
    common = [[word() for _ in range(window + n)] for n in (-1, 0, 1, 40)]
    texts = []
    for i in range(250):
        words = [word() for _ in range(rnd.randint(0, 3 * window))]
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randint(0, len(words))
            words[at:at] = rnd.choice(common)
        texts.append(rnd.choice([" ", "\n", " \t "]).join(words))
    texts += [None, "", " \r\n ", "ha " * 500, "to be or not " * 60, texts[0], texts[0].replace(" ", "  "), "one long text " + "z" * 300_000]
    rows = [(i if i % 9 else None, t, "clash", i) for i, t in enumerate(texts)] + [(1, texts[2], "clash", len(texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, part int").repartition(5)
    got = repeats.without_repeats(docs, window=window, seed_words=seed_words)
    assert got.columns == ["doc_id", "text", "part", "n_words", "n_removed", "kept"]
    want = [(r[3], *found) for r, found in zip(rows, kept_by_hand([r[1] for r in rows], window))]
    assert sorted((r.part, r.n_words, r.n_removed, r.kept) for r in got.collect()) == want
    assert repeats.without_repeats(docs.where("false")).count() == 0


def test_a_long_text_is_hashed_in_pieces(monkeypatch):
    text = " ".join(f"word{i % 700}" * (1 + i % 3) for i in range(3000))
    whole = repeats.word_hashes(text)
    monkeypatch.setattr(repeats, "_CHUNK", 50)
    assert (repeats.word_hashes(text) == whole).all() and len(set(whole.tolist())) == len(set(text.split()))


def tree_by_hand(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings_by_hand(levels, i):
    for level in levels[:-1]:
        first = i - i % 16
        yield "".join(level[first:i]), "".join(level[i + 1 : first + 16])
        i //= 16


def test_proofs_of_trees_of_all_heights(spark):
    sizes = {None: 1, "": 16, "a": 17, "b": 256, "c": 257, "d": 4097, "é": 2}
    rows = [(i if i % 50 else 7, s, sha(f"{s}{i % 1000}")) for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "id long, source string, leaf string, root string, place int").repartition(7)
    got = merkle.dataset_proofs(table, "source", "id", "leaf")
    assert got.columns == ["id", "source", "leaf", "place", "subroot", "root", "path"]
    got = got.withColumn("folded", merkle.folded("leaf", "path")).withColumn("digest", merkle.path_digest("path")).collect()

    own = {s: sorted((i, leaf) for i, t, leaf in rows if t == s) for s in sizes}
    trees = {s: tree_by_hand([leaf for _, leaf in own[s]]) for s in sizes}
    top = tree_by_hand([trees[s][-1][0] for s in sizes])
    want = []
    for k, s in enumerate(sizes):
        for i, (id_, leaf) in enumerate(own[s]):
            path = [*siblings_by_hand(trees[s], i), *siblings_by_hand(top, k)]
            want.append((id_, leaf, trees[s][-1][0], top[-1][0], top[-1][0], sha("".join(a + b for a, b in path))))
    assert sorted((r.id, r.leaf, r.subroot, r.root, r.folded, r.digest) for r in got) == sorted(want)


def test_proof_of_one_row_and_of_none(spark):
    row = spark.createDataFrame([(None, "é", None)], "id long, text string, source string")
    leaf = row.withColumn("leaf", merkle.row_digest("id", "text", "source"))
    found = merkle.dataset_proofs(leaf, "source", "id", "leaf").first()
    assert found.leaf == found.subroot == found.root == sha("-2:é-") and found.path == []
    assert merkle.dataset_proofs(leaf.where("false"), "source", "id", "leaf").count() == 0


def clusters_by_hand(points, k, rounds):
    """``points``: key and whole components, in order of the keys' digests."""
    centres = [p for _, p in points[:k]]
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    nearest = lambda p: min(range(len(centres)), key=lambda c: (away(p, centres[c]), c))
    for _ in range(rounds):
        own = [nearest(p) for _, p in points]
        for c in set(own):
            members = [p for (_, p), o in zip(points, own) if o == c]
            centres[c] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((key, nearest(p), away(p, centres[nearest(p)]), centres[nearest(p)]) for key, p in points)


@pytest.mark.parametrize("rounds", [0, 1, 12])
def test_clusters_equal_plain_rounds(spark, rounds):
    rnd = random.Random(3)
    rows = [(i, [rnd.gauss(i % 5, 0.7) for _ in range(3)]) for i in range(400)] + [(400 + i, [1.0, 1.0, 1.0]) for i in range(50)]
    bad = [None, [], [1.0, 2.0], [1.0, None, 2.0], [math.nan, 1.0, 1.0], [math.inf, 1.0, 1.0], [1.0] * 4, [1e30, 0.0, 0.0]]
    table = spark.createDataFrame([*rows, rows[5], *((900, b) for b in bad)], "id long, cell array<double>").repartition(3)
    got = centroids.clustered(table, "cell", "id", centroids=6, rounds=rounds, dimensions=3, scale=10)
    points = [(i, [math.floor(10 * x) for x in cell]) for i, cell in [*rows, rows[5]]]
    points.sort(key=lambda p: (sha(f"3:{p[0]}"), p[1]))
    assert sorted((r.id, r.cluster, r.distance, list(r.centroid)) for r in got.collect()) == clusters_by_hand(points, 6, rounds)


def test_fewer_vectors_than_centroids(spark):
    table = spark.createDataFrame([(None, [0.5]), (3, [2.0])], "vec_id long, embedding array<float>")
    got = centroids.clustered(table, dimensions=1).collect()
    assert sorted((r.cluster, r.distance, r.centroid) for r in got) == [(0, 0, [2048]), (1, 0, [512])]
    assert centroids.clustered(table.where("false")).count() == 0
