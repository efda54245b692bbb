"""Banking jobs on a few made-up rows, with results worked out by hand."""

import datetime
import json
from decimal import Decimal as Dec

import pytest

from ledgerspark import schemas
from ledgerspark.operators import changes, ledger, split

T = datetime.datetime
BANKS = [(1, "Ngân hàng Sen", "LotusBank"), (2, "Ngân hàng Tre", "BambooBank")]
PURPOSES = [(1, "mua sắm"), (2, "thanh toán lương")]
TRANSFERS = "transID long, fromBankAccount string, toBankAccount string, amount decimal(12,2), fees decimal(7,2), typeID int, createDate timestamp_ntz"
ACCOUNTS = "userID long, accountPayID string, surplus decimal(12,2), bankID int"


@pytest.fixture(scope="module")
def banks(spark):
    return spark.createDataFrame(BANKS, "bankID int, bankName string, aliasName string")


@pytest.fixture(scope="module")
def purposes(spark):
    return spark.createDataFrame(PURPOSES, "typeID int, name string")


@pytest.fixture(scope="module")
def transfers(spark):
    return spark.createDataFrame([
        (1, "a", "b", Dec("100.00"), Dec("0.02"), 1, T(2024, 3, 15, 0, 0)),
        (2, "b", "a", Dec("30.50"), Dec("0.01"), 2, T(2024, 3, 15, 23, 59, 59)),
        (3, "a", "a", Dec("10.00"), Dec("0.00"), 2, T(2024, 3, 16, 0, 0)),
        (4, "c", "b", Dec("5.00"), Dec("0.00"), None, T(2024, 3, 15, 12, 0)),
    ], TRANSFERS)


@pytest.fixture(scope="module")
def payment_accounts(spark):
    """Account "a" is held twice; its first user's row counts for the opening balance."""
    return spark.createDataFrame(
        [(2, "a", Dec("999.00"), 2), (1, "a", Dec("500.00"), 1), (3, "b", Dec("0.00"), 2), (4, "idle", Dec("7.10"), 1)], ACCOUNTS
    )


def landed(spark, name, rows):
    """Rows of a landed table, NULL where nothing is given."""
    schema = schemas.INPUTS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_running_balances(transfers, payment_accounts):
    got = sorted((r.accountPayID, r.transID, r.leg, r.balance) for r in ledger.running_balances(transfers, payment_accounts, 2).collect())
    assert got == [
        ("a", 1, 1, Dec("399.98")), ("a", 2, 2, Dec("430.48")), ("a", 3, 1, Dec("420.48")), ("a", 3, 2, Dec("430.48")),
        ("b", 1, 2, Dec("100.00")), ("b", 2, 1, Dec("69.49")), ("b", 4, 2, Dec("74.49")), ("c", 4, 1, Dec("-5.00")),
    ]


def test_account_balances_and_statements(spark, transfers, payment_accounts):
    users = spark.createDataFrame([(1, "ann"), (3, "bo"), (4, "cy"), (9, "no account")], "userID long, username string")
    got = {r.username: (r.accountPayID, r.balance, r.statement) for r in ledger.account_balances(users, payment_accounts, transfers).collect()}
    assert got == {
        "ann": ("a", Dec("430.48"), "430.48 VND"), "bo": ("b", Dec("74.49"), "74.49 VND"), "cy": ("idle", Dec("7.10"), "7.1 VND"),
    }


def test_recent_transactions(spark, transfers):
    rows = transfers.selectExpr("*", "'Success' AS status")
    got = sorted((r.accountPayID, r.rank, r.transID, r.sender) for r in ledger.recent_transactions(rows, 2).collect())
    assert got == [("a", 1, 3, 1), ("a", 2, 2, 0), ("b", 1, 2, 1), ("b", 2, 4, 0), ("c", 1, 4, 1)]


def test_post_transfers(spark, banks):
    feed = landed(spark, "account_feed", [
        {"userID": 1, "accountPayID": " 01 ", "banktype": "lotusbank ", "surplus": 1000.0},
        {"userID": 2, "accountPayID": "02", "banktype": "BambooBank", "surplus": 50.0},
        {"userID": 3, "accountPayID": "03", "banktype": "no bank", "surplus": 50.0},
    ])
    ask = lambda i, a, b, bank, amount: {"transID": i, "fromBankAccount": a, "toBankAccount": b, "toBankType": bank, "amount": amount}
    requests = landed(spark, "transaction_feed", [
        ask(3, "02", "01", "LotusBank", 125.0), ask(1, "01", " 02", "BambooBank", 500.0), ask(1, "01", " 02", "BambooBank", 500.0),
        ask(2, "99", "01", "LotusBank", 1.0), ask(4, "01", "02", "bamboobank", 1.0), ask(5, "01", "03", "no bank", 1.0),
        ask(6, "01", "01", "LotusBank", 2000.0),
    ])
    out = ledger.post_transfers(requests, feed, banks)
    assert {r.transID: (r.reason, r.fees, r.surplus, r.status) for r in out["result"].collect()} == {
        1: (None, Dec("0.10"), Dec("499.90"), "Success"),
        2: ("unknown sender", None, None, None),
        3: (None, Dec("0.03"), Dec("424.97"), "Success"),  # the fee of 0.025 is rounded up
        4: ("unknown payee", None, None, None),
        5: ("unknown payee", None, None, None),
        6: (None, Dec("0.40"), Dec("-1375.50"), "Success"),
    }
    assert {r.accountPayID: r.balance for r in out["closing"].collect()} == {"01": Dec("624.50"), "02": Dec("424.97"), "03": Dec("50.00")}


def test_banks_and_purposes_are_encoded(spark, banks, purposes):
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(["lotusbank", "bamboobank", "lotus bank", None])], "userID long, banktype string")
    rows = rows.selectExpr("*", "'x' AS accountPayID", "1.0D AS surplus", "1 AS status", "timestamp_ntz'2024-01-01' AS createDate")
    assert {r.userID: r.bankID for r in split.split_accountpayment(rows, banks).join(rows, "userID").collect()} == {0: 1, 1: 2, 2: None, 3: None}


def change(i, loan, at, old, new):
    image = lambda d: json.dumps({"loanid": loan, "accountpayid": "a", "loan": 500, "expire": "2024-03-10T00:00:00", "createdate": "2024-01-10T08:00:00", **d})
    return {"id": i, "table_name": "loan", "operation": "UPDATE", "old_data": image(old), "new_data": image(new), "changed_at": at}


def test_loan_changes(spark):
    utc = lambda d, h=12: T(2024, 3, d, h, tzinfo=datetime.timezone.utc)
    ok = {"status": "accept"}
    log = landed(spark, "change_log", [
        change(1, 1, utc(1), {}, ok), change(2, 1, utc(2), {}, {"status": "reject"}),
        change(3, 1, utc(10, 23), ok, {**ok, "bad": 0}),  # on the last day: repaid in time
        change(4, 2, utc(11, 0), ok, {**ok, "bad": 1}), change(5, 2, utc(20), ok, {**ok, "bad": 0}),
        change(6, 9, utc(20), ok, {**ok, "bad": 1}),  # of a loan that is not there
    ])
    base = spark.createDataFrame([(1, None, None, None), (2, "accept", None, None)], "loanID long, status string, bad int, paymentDate timestamp_ntz")
    decoded = changes.daily_loan_changes(log)
    assert {r.id: r.branch for r in decoded.collect()} == {1: "status", 2: "status", 3: "repayment", 4: "overdue", 5: "overdue", 6: "overdue"}
    assert {r.loanID: r.status for r in changes.apply_status_changes(base, decoded).collect()} == {1: "reject", 2: "accept"}
    assert {r.loanID: (r.bad, r.paymentDate) for r in changes.apply_repayments(base, decoded).collect()} == {
        1: (0, T(2024, 3, 10, 23)), 2: (None, None)
    }
    assert [(r.loanID, r.changeID, r.bad, r.status, r.paymentDate, r.loan) for r in changes.append_overdue_versions(base, decoded).collect()] == [
        (2, 5, 0, "accept", T(2024, 3, 20, 12), 500)
    ]
