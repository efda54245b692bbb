"""API log parsing, tagging and indexing."""

import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerspark.operators import api_logs
from ledgerspark.sources import logfiles
from ledgerspark.streaming import logs as stream_logs

LINE = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+): (.*)$")


def _brute_index(path):
    out = {}
    for r in pq.read_table(path).to_pylist():
        name = r["filePath"].rsplit("/", 1)[-1]
        m = re.match(r"(.*)_(\d{2})_(\d{2})_(\d{4})\.log$", name)
        api = m.group(1)
        if api not in api_logs.INDEXED_APIS:
            continue
        lm = LINE.match(r["line"])
        if lm:
            level, data = lm.group(2), lm.group(3)
            if any(w in data for w in ("START", "END", "REPORT")):
                continue
            if api in ("login", "transaction"):
                resp = not (level == "ERROR" or "-1" in data)
            elif api == "register":
                resp = False if "False" in data else (True if "True" in data else None)
            else:
                resp = None
            out[(r["filePath"], r["lineNo"])] = (api, lm.group(1)[:10], level, data, True, resp)
        else:
            day = f"{m.group(4)}-{m.group(3)}-{m.group(2)}"
            out[(r["filePath"], r["lineNo"])] = (api, day, None, None, False, None)
    return out


def _as_dict(df):
    return {
        (r["filePath"], r["lineNo"]): (r["api"], str(r["dt"]), r["loglevel"], r["data"], r["parsed"], r["response"])
        for r in df.collect()
    }


def test_index_matches_brute_force(spark, sf001):
    got = _as_dict(api_logs.index_api_logs_job(spark, sf001))
    assert got == _brute_index(os.path.join(sf001, "api_log_lines.parquet"))


def test_stream_index_equals_batch_index(spark, sf001):
    batch = _as_dict(api_logs.index_events(api_logs.read_table(spark, sf001, "api_log_lines")))
    assert _as_dict(stream_logs.stream_index_logs_job(spark, sf001)) == batch


@pytest.fixture
def small_blocks(spark):
    option = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(option)
    spark.conf.set(option, "3000")
    yield
    spark.conf.set(option, before)


def test_lines_of_split_files_are_numbered(spark, tmp_path, small_blocks):
    """Made-up files, some of them cut into several blocks, with odd lines and names."""
    texts = {
        "a/login_01_02_2024.log": "".join(f"line {i}\n" for i in range(2000)),
        "b c+d/é%20_1.log": "\n\n x \r\n\u2028\tlast",
        "empty.log": "",
        "b/one.log": "\n",
        "b/long.log": "first\n" + "z" * 20_000 + "\nthird\n",
    }
    want = []
    for name, text in texts.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        lines = text.split("\n")
        want += [(name, i, line) for i, line in enumerate(lines if lines[-1] else lines[:-1], 1)]
    for folder in (f"{tmp_path}/logs", f"file://{tmp_path}/logs/"):
        assert sorted(map(tuple, logfiles.read_lines(spark, folder).collect())) == sorted(want)
    seen = []
    args = (spark, f"{tmp_path}/logs", lambda rows, _: seen.extend(map(tuple, rows.collect())), str(tmp_path / "ckpt"))
    stream_logs.stream_log_files(*args)
    (tmp_path / "logs" / "late.log").write_bytes(b"x\ny")
    stream_logs.stream_log_files(*args)
    assert sorted(seen) == sorted([*want, ("late.log", 1, "x"), ("late.log", 2, "y")])


def test_index_of_a_folder_equals_that_of_the_line_table(spark, sf0001, tmp_path):
    table = pq.read_table(os.path.join(sf0001, "api_log_lines.parquet")).to_pylist()
    for r in sorted(table, key=lambda r: (r["filePath"], r["lineNo"])):
        path = tmp_path / "logs" / r["filePath"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as f:
            f.write(r["line"].encode() + b"\n")
    want = _as_dict(api_logs.index_events(api_logs.read_table(spark, sf0001, "api_log_lines")))
    assert _as_dict(api_logs.index_events(logfiles.read_lines(spark, str(tmp_path / "logs")))) == want
    stream_logs.index_log_files(spark, str(tmp_path / "logs"), str(tmp_path / "index"), str(tmp_path / "ckpt"))
    assert _as_dict(api_logs.read_index(spark, str(tmp_path / "index"))) == want


def test_durations_of_odd_lines(spark):
    # Made-up log lines: a REPORT with and without a duration, a traceback line.
    rows = [
        ("n/login/login_01_02_2024.log", 1, "2024-02-01 10:00:00 INFO: REPORT RequestId: abc-1 Duration: 12.5 ms"),
        ("n/login/login_01_02_2024.log", 2, "2024-02-01 10:00:01 ERROR: REPORT RequestId: abc-2"),
        ("n/login/login_01_02_2024.log", 3, "Traceback (most recent call last):"),
        ("n/dataloan/dataloan_01_02_2024.log", 4, "2024-02-01 10:00:02 INFO: REPORT RequestId: d-3 Duration: 3 ms "),
    ]
    df = spark.createDataFrame(rows, "filePath string, lineNo bigint, line string")
    got = {r["lineNo"]: r for r in api_logs.request_durations(df).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1]["request_id"] == "abc-1" and got[1]["duration_ms"] == 12.5 and got[1]["api"] == "login"
    assert got[2]["request_id"] == "abc-2" and got[2]["duration_ms"] is None
    assert got[4]["duration_ms"] == 3.0 and got[4]["api"] == "dataloan"
