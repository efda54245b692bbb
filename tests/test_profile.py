"""The seeded split and the profiles, against brute force in pandas."""

import hashlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerspark.operators import profile as P

DOUBLES = {"amount", "surplus"}


def _row_text(cols, row):
    parts = []
    for c in cols:
        v = row[c]
        if v is None:
            parts.append("")
        elif c in DOUBLES:
            parts.append(repr(float(v)))
        else:
            parts.append(v if isinstance(v, str) else str(int(v)))
    return "|".join(parts)


def brute_split(path: str) -> pd.DataFrame:
    table = pq.read_table(path)
    cols = table.column_names
    raw = table.to_pandas()
    raw["_h"] = [hashlib.md5(("0|" + _row_text(cols, r)).encode()).hexdigest() for r in table.to_pylist()]
    raw = raw.sort_values("_h", kind="stable")
    rank = raw.groupby("isFraud", dropna=False).cumcount() + 1
    n = raw.groupby("isFraud", dropna=False)["_h"].transform("size")
    raw["split"] = np.where(rank <= (3 * n + 5) // 10, "test", "train")
    return raw.drop(columns="_h")


def _bag(df, cols):
    return df[cols].astype(str).agg("|".join, axis=1).value_counts().sort_index()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def both(spark, root):
    return P.fraud_split(spark, root), brute_split(f"{root}/fraud_training.parquet")


def test_split_matches_brute_force(both):
    got, want = both
    cols = list(want.columns)
    assert _bag(got.toPandas(), cols).equals(_bag(want, cols))


def test_numeric_summary_matches_pandas(both):
    got, want = both
    out = P.numeric_summary(got).toPandas()
    for s in ("train", "test"):
        for c in P.NUMERIC:
            g = want[want.split == s][c].dropna().astype(float)
            row = out[(out.split == s) & (out.column == c)]
            if len(g) == 0:
                assert len(row) == 0
                continue
            row = row.iloc[0]
            exp = [len(g), g.mean(), g.std() if len(g) > 1 else np.nan, g.min(), g.quantile(0.25), g.quantile(0.5), g.quantile(0.75), g.max()]
            act = [row["count"], row["mean"], row["std"], row["min"], row["q25"], row["q50"], row["q75"], row["max"]]
            assert np.allclose(np.array(exp, float), np.array(act, float), rtol=1e-9, equal_nan=True), (s, c)


def test_approx_quartiles_rank_error(both):
    got, want = both
    out = P.approx_quartiles(got).toPandas()
    for r in out.itertuples():
        g = np.sort(want[want.split == r.split][r.column].dropna().astype(float).to_numpy())
        n = len(g)
        assert r.count == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            exact = int(np.ceil(p * n))
            lo, hi = np.searchsorted(g, q, "left") + 1, np.searchsorted(g, q, "right")
            assert q in g and lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_skewness_example(spark):
    df = spark.createDataFrame([("train", float(x)) for x in (1, 2, 3, 10, 25)], "split string, amount double")
    df = df.withColumn("surplus", df.amount)
    out = P.column_skewness(df).collect()
    assert all(abs(r.skewness - 1.647372) < 1e-6 for r in out)


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([("test", float(x), 5.0) for x in range(16)], "split string, amount double, surplus double")
    out = {(r.column, r.bin): r["count"] for r in P.histograms(df).collect()}
    assert out[("amount", 15)] == 2 and sum(v for (c, _), v in out.items() if c == "amount") == 16
    assert out[("surplus", 1)] == 16 and out[("surplus", 2)] == 0


def test_density_integrates_to_about_one(both):
    got, _ = both
    out = P.density_curves(got).toPandas()
    for (_, _), g in out.groupby(["split", "column"]):
        g = g.sort_values("i")
        if g.density.notna().all():
            area = np.trapezoid(g.density, g.x)
            assert 0.5 < area < 1.01


def test_density_matches_brute_force(spark):
    values = [1.0, 2.0, 4.0, 8.0, 9.0]
    df = spark.createDataFrame([("train", v, -v) for v in values], "split string, amount double, surplus double")
    x = np.array(values)
    h = x.std(ddof=1) * len(x) ** -0.2
    for r in P.density_curves(df).where("column = 'amount'").collect():
        at = 1 + r.i * 8 / 199
        want = np.exp(-(((at - x) / h) ** 2) / 2).sum() / (len(x) * h * np.sqrt(2 * np.pi))
        assert abs(r.x - at) < 1e-9 and abs(r.density - want) < 1e-9


def test_correlation_matches_pandas(both):
    got, want = both
    train = want[want.split == "train"][list(P.NUMERIC)].astype(float)
    exact = train.corr(min_periods=2)
    out = {(r.col_a, r.col_b): r.corr for r in P.correlation_matrix(got).collect()}
    assert set(out) == {(a, b) for a in P.NUMERIC for b in P.NUMERIC}
    for (a, b), v in out.items():
        assert (v is None) == bool(np.isnan(exact.loc[a, b])) and (v is None or abs(v - exact.loc[a, b]) < 0.0051)


def test_category_counts_and_fraud_shares(both):
    got, want = both
    counts = {(r.split, r.column, r.value): r["count"] for r in P.category_counts(got).collect()}
    expected = {}
    for c in P.CATEGORIES:
        for (s, v), n in want.dropna(subset=[c]).groupby(["split", c]).size().items():
            expected[s, c, v if isinstance(v, str) else str(int(v))] = n
    assert counts == expected
    test = want[(want.split == "test") & want.method.notna()]
    shares = {r.value: (r["count"], r.fraud_share) for r in P.fraud_rate_crosstabs(got).where("feature = 'method'").collect()}
    assert set(shares) == set(test.method)
    for method, rows in test.groupby("method"):
        assert shares[method][0] == len(rows) and abs(shares[method][1] - (rows.isFraud == 1).mean()) < 1e-12


def test_duplicates_and_nulls(both):
    got, want = both
    dup = {r.split: r for r in P.duplicate_check(got).collect()}
    nul = {(r.split, r.column): r.nulls for r in P.null_counts(got).collect()}
    for s in ("train", "test"):
        w = want[want.split == s].drop(columns="split")
        assert dup[s].rows == len(w)
        assert dup[s].distinct_rows == len(w.astype(str).drop_duplicates())
        for c in w.columns:
            assert nul[(s, c)] == int(w[c].isna().sum())
