"""Operational schema rule counts against brute force in pandas."""

import os

import pandas as pd
import pytest

from ledgerspark.operators import constraints as C
from ledgerspark.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def result(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    got = C.constraint_violations_job(spark, root).toPandas()
    return root, {(r.table_name, r.rule, r.column_name): r.violations for r in got.itertuples()}


def _feed(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet")).drop_duplicates()


def test_every_rule_is_reported_once(result):
    _, got = result
    expected = sum(1 + len(r.not_null) + len(r.max_length) + len(r.decimal) + len(r.foreign) for r in C.RULES)
    assert len(got) == expected


def test_not_null_and_length_counts(result):
    root, got = result
    tx = _feed(root, "transaction_feed")
    assert got[("moneytransaction", "not null", "method")] == int(tx["method"].isna().sum())
    assert got[("moneytransaction", "length <= 255", "content")] == int((tx["content"].str.len() > 255).sum())
    acc = _feed(root, "account_feed")
    assert got[("profileuser", "length <= 20", "firstname")] == int((acc["firstname"].str.len() > 20).sum())


def test_primary_key_counts(result):
    root, got = result
    tx = _feed(root, "transaction_feed")
    n = tx.groupby("transID", dropna=False).size()
    assert got[("moneytransaction", "primary key", "transID")] == int(n[n > 1].sum())


def test_account_foreign_key_counts(result):
    root, got = result
    acc = set(_feed(root, "account_feed")["accountPayID"].dropna().str.strip())
    loans = _feed(root, "loan_feed")["accountPayID"].dropna().str.strip()
    assert got[("loan", "foreign key", "accountPayID")] == int((~loans.isin(acc)).sum())
