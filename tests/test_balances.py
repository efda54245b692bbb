"""Daily balance snapshots against balances added up by hand."""

import datetime
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import split
from ledgerspark.plans import balances as B
from ledgerspark.plans.views import Warehouse

D = datetime.date
DAY = datetime.timedelta(days=1)
TRANSFERS = "fromBankAccount string, toBankAccount string, amount decimal(12,2), fees decimal(7,2), createDate timestamp_ntz, dt date"


def by_hand(transfers, openings):
    """``{(account, day): balance}`` from all transfers at once."""
    first = {a: created for a, _, created in openings}
    for a, b, _, _, at, _ in transfers:
        for account in (a, b):
            first[account] = min(first.get(account, at.date()), at.date())
    start = {a: opening for a, opening, _ in openings}
    end, out = max(t[4].date() for t in transfers), {}
    for account, day in first.items():
        while day <= end:
            own = [t for t in transfers if t[4].date() <= day]
            gained = sum(t[2] or 0 for t in own if t[1] == account) - sum((t[2] or 0) + (t[3] or 0) for t in own if t[0] == account)
            out[account, day] = start.get(account, 0) + gained
            day += DAY
    return out


def stored_balances(snapshots):
    rows = snapshots.read().collect()
    assert len({(r.accountPayID, r.day) for r in rows}) == len(rows)
    return {(r.accountPayID, r.day): r.balance for r in rows}


def test_days_that_land_in_any_order_give_the_same_balances(spark, tmp_path):
    """Made-up transfers, a few of which land days late; accounts become known one by one."""
    rnd = random.Random(5)
    rows = []
    for i in range(160):
        day = D(2024, 3, 1) + rnd.randrange(8) * DAY
        at = datetime.datetime.combine(day, datetime.time(rnd.randrange(24)))
        amount = None if i % 40 == 7 else Decimal(rnd.randrange(1, 10**6)) / 100
        fee = None if i % 30 == 3 else Decimal(rnd.randrange(100)) / 100
        rows.append((rnd.choice("abcde"), rnd.choice("abcdefgh"), amount, fee, at, day + (rnd.randrange(1, 6) * DAY if i % 9 == 0 else 0 * DAY)))
    openings = [(a, Decimal(1000 * i), D(2024, 2, 27) + i * DAY) for i, a in enumerate("abcdxyz")]
    table = spark.createDataFrame(rows, TRANSFERS).cache()
    known = lambda n: spark.createDataFrame(openings[:n], "accountPayID string, opening decimal(14,2), created date")
    want = by_hand(rows, openings)
    landed = sorted({r[5] for r in rows})
    shuffled = random.Random(1).sample(landed, len(landed))
    for name, loads in (("once", [landed]), ("mixed", [shuffled[:4], shuffled[4:5], shuffled[5:]])):
        snapshots = B.BalanceSnapshots(spark, str(tmp_path / name))
        for i, load in enumerate(loads):
            own = table.where(F.col("dt").isin(load))
            snapshots.add(own, known(7 if load is loads[-1] else 2 + i))
            if i == 0:
                snapshots.add(own, known(7 if load is loads[-1] else 2))  # offered again
        assert stored_balances(snapshots) == want, name


def test_a_new_day_reads_no_older_transfer(spark, tmp_path):
    """The old transfers are gone when the next day lands, and a failed run leaves no trace."""
    at = lambda d: datetime.datetime(2024, 3, d, 12)
    openings = spark.createDataFrame([("a", Decimal(100), D(2024, 3, 1))], "accountPayID string, opening decimal(14,2), created date")
    snapshots = B.BalanceSnapshots(spark, str(tmp_path))
    snapshots.add(spark.createDataFrame([("a", "b", Decimal(10), Decimal(1), at(2), D(2024, 3, 2))], TRANSFERS), openings)
    snapshots.read().withColumn("run", F.lit("failed")).write.mode("append").partitionBy("day", "run").parquet(snapshots.rows_path)
    snapshots.add(spark.createDataFrame([("b", "a", Decimal(5), Decimal(0), at(4), D(2024, 3, 4))], TRANSFERS), openings)
    days = {a: [int(v) for (b, _), v in sorted(stored_balances(snapshots).items()) if a == b] for a in "ab"}
    assert days == {"a": [100, 89, 89, 94], "b": [10, 10, 5]}


def test_snapshots_of_the_landed_feeds(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    got = {(r.accountPayID, r.day): r.balance for r in B.balance_snapshots_job(spark, sf0001).collect()}
    rows = split.split_moneytransaction(wh.curated_transactions, wh.purposes, keep_day=True)
    net = {}
    for t in rows.collect():
        net[t.fromBankAccount] = net.get(t.fromBankAccount, 0) - (t.amount or 0) - (t.fees or 0)
        net[t.toBankAccount] = net.get(t.toBankAccount, 0) + (t.amount or 0)
    openings = {r.accountPayID: r.opening for r in B.account_openings(wh.curated_accounts, wh.banks).collect()}
    end = max(day for _, day in got)
    assert {a: v for (a, day), v in got.items() if day == end} == {
        a: (openings.get(a) or 0) + net.get(a, 0) for a in {*net, *openings} if (a, end) in got
    }
    assert set(net) <= {a for a, day in got if day == end}
