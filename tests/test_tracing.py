"""Suspicious money followed through accounts, against a search transfer by transfer."""

import datetime
import random

from pyspark.sql import functions as F

from ledgerspark.operators import tracing
from ledgerspark.operators.tracing import trace_money

FIELDS = "transID bigint, fromBankAccount string, toBankAccount string, createDate timestamp_ntz, bad boolean"


def _brute(rows, within=86_400):
    hops = {r[0]: (0, None) for r in rows if r[4]}
    step = 0
    while True:
        reached = {}
        for t, sender, _, at, _ in rows:
            brought = [
                (time, other) for other, _, receiver, time, _ in rows
                if hops.get(other, (None,))[0] == step and receiver == sender and 0 < (at - time).total_seconds() <= within
            ]
            if t not in hops and brought:
                reached[t] = (step + 1, max(brought)[1])
        if not reached:
            return hops
        hops |= reached
        step += 1


def _traced(spark, rows, work):
    found = trace_money(spark.createDataFrame(rows, FIELDS).repartition(3), F.col("bad"), str(work)).collect()
    assert len({r.transID for r in found}) == len(found)
    return {r.transID: (r.hops, r.from_transID) for r in found}


def test_traces_equal_a_plain_search(spark, tmp_path):
    rng, start = random.Random(5), datetime.datetime(2024, 1, 1)
    # Few accounts, and times on a coarse grid, so that ties and exact 24-hour gaps occur.
    rows = [
        (i, rng.choice("aaabcdef"), rng.choice("aaabcdef"), start + datetime.timedelta(minutes=30 * rng.randrange(700)), rng.random() < 0.03)
        for i in range(160)
    ]
    got = _traced(spark, rows, tmp_path / "w")
    assert got == _brute(rows) and max(h for h, _ in got.values()) > 2


def test_window_ends_after_a_day_and_excludes_the_same_second(spark, tmp_path):
    at = lambda s: datetime.datetime(2024, 1, 1, 12, 59, 59) + datetime.timedelta(seconds=s)
    rows = [(1, "x", "a", at(0), True), (2, "a", "b", at(0), False), (3, "a", "c", at(86_400), False), (4, "a", "d", at(86_401), False)]
    assert _traced(spark, rows, tmp_path / "w") == {1: (0, None), 3: (1, 1)}
    assert _traced(spark, rows[1:], tmp_path / "none") == {}


def test_steps_send_no_transfers_through_the_driver(spark):
    others = spark.createDataFrame([(2, "a", "b", 10)], "transID bigint, sender string, receiver string, time bigint")
    last = spark.createDataFrame([(1, "a", 5, None, 0)], tracing.REACHED)
    step = tracing._next_step(others, last, last, tracing.WITHIN)
    assert [(r.transID, r.brought.transID) for r in step.collect()] == [(2, 1)]
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
