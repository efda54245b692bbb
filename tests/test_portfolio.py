"""Customer, loan and account reports, and the reconciliation of transfers, against plain versions."""

import collections
import datetime
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import api_logs, ledger, portfolio, reconcile
from ledgerspark.plans.views import Warehouse
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfer_velocity(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(ledger.transfer_velocity_job(spark, root), duck(root), ledger.TRANSFER_VELOCITY_SQL)


def test_an_hour_excludes_its_first_second(spark):
    at = lambda s: datetime.datetime(2024, 1, 31, 23, 30) + datetime.timedelta(seconds=s)
    rows = [(1, "a", at(0)), (2, "a", at(3600)), (3, "a", at(3599)), (4, "a", at(3599)), (5, "b", at(10))]
    got = ledger.transfer_velocity(spark.createDataFrame(rows, "transID int, fromBankAccount string, createDate timestamp_ntz"))
    assert {r.transID: r.transfers_last_hour for r in got.collect()} == {1: 1, 2: 3, 3: 3, 4: 3, 5: 1}


def test_monthly_statements_chain(spark, sf001):
    rows = collections.defaultdict(list)
    for r in ledger.monthly_statements_job(spark, sf001).collect():
        rows[r.accountPayID].append(r)
        assert r.closing_balance == r.opening_balance + r.money_in - r.money_out - r.fees
    for own in rows.values():
        own.sort(key=lambda r: r.month)
        assert all(a.closing_balance == b.opening_balance for a, b in zip(own, own[1:]))
    wh = Warehouse(spark, sf001)
    closing = {r.accountPayID: r.balance for r in ledger.closing_balances(wh.moneytransaction, wh.accountpayment).collect()}
    assert all(own[-1].closing_balance == closing[a] for a, own in rows.items() if a in closing)


LOANS = "loanID int, changeID long, accountPayID string, loan int, status string, bad int"


def test_loan_portfolio_counts_each_loan_once(spark):
    loans = [
        (1, 0, "a", 100, "accept", None), (2, 0, "a", 50, "accept", 0), (2, 9, "a", 50, "accept", 1), (3, 0, "b", 7, "reject", None),
        (4, 0, "b", 30, "accept", 0), (5, 0, "x", 9, "accept", None),
    ]
    accounts = [("a", 2, 1, 0.0), ("a", 1, 2, 0.0), ("b", 3, 1, 0.0)]
    ap = spark.createDataFrame(accounts, "accountPayID string, userID long, bankID int, surplus double")
    banks = spark.createDataFrame([(1, "One"), (2, "Two")], "bankID int, aliasName string")
    got = portfolio.loan_portfolio_by_bank(spark.createDataFrame(loans, LOANS), ap, banks)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "One", 0, 0, 0, None), (2, "Two", 2, 150, 50, 50 / 150), (None, None, 1, 9, 0, 0.0)], key=str
    )


def test_customer_overview_counts_shared_accounts_once(spark, sf001):
    wh = Warehouse(spark, sf001)
    got = {r.citizenID: r for r in portfolio.customer_overview_job(spark, sf001).collect()}
    held = collections.defaultdict(set)
    for r in wh.curated_accounts.where("citizenID IS NOT NULL").collect():
        held[r.citizenID].add(r.accountPayID)
    balance = {r.accountPayID: r.balance for r in ledger.closing_balances(wh.moneytransaction, wh.accountpayment).collect()}
    saved = collections.Counter()
    for r in wh.savingdeposit.collect():
        saved[r.accountPayID] += r.money
    assert set(got) == set(held)
    for citizen, own in held.items():
        r = got[citizen]
        assert (r.account_count, r.balance, r.deposit_total) == (len(own), sum(balance[a] for a in own), sum(saved[a] for a in own))


def test_api_health_quantiles_occur(spark, sf001):
    root = f"{sf001}/api_log_lines.parquet"
    durations = collections.defaultdict(list)
    for r in api_logs.request_durations(spark.read.parquet(root)).collect():
        durations[r.api, r.ts.date()].append(r.duration_ms)
    got = api_logs.api_health_report_job(spark, sf001).collect()
    assert len(got) == len(durations) and sum(r.rejected for r in got) > 0
    for r in got:
        own = durations[r.api, r.dt]
        known = [d for d in own if d is not None]
        assert (r.requests, r.errors) == (len(own), len(own) - len(known))
        assert r.p50_ms == (statistics.median_low(known) if known else None)


def test_reconciliation_of_made_up_records(spark):
    kind = "transID long, fromBankAccount string, toBankAccount string, amount double, fees double, surplus double, createDate timestamp_ntz"
    at = lambda day: datetime.datetime(2024, 1, day)
    row = lambda i, day, amount=1.0, payee="b": (i, " a", payee, amount, None, 0.0, at(day))
    stored = [row(1, 1), row(2, 2), row(3, 3), row(3, 3), row(4, 4), row(None, 5)]
    published = [row(2, 2, payee="b "), row(3, 3, amount=2.0), row(5, 4)]
    got = reconcile.reconcile_transfers({
        "stored": spark.createDataFrame(stored, kind), "published": spark.createDataFrame(published, kind),
        "captured": spark.createDataFrame([], kind),
    })
    assert {r.transID: (r.missing, r.differs) for r in got.collect()} == {
        3: ([], ["amount"]), 4: (["published"], []), 5: (["stored"], []),
    }


def test_reconciliation_of_the_landed_tables(spark, sf001):
    got = reconcile.reconcile_transfers_job(spark, sf001)
    assert got.where(F.size("missing") + F.size("differs") == 0).isEmpty()
