"""Lost transfers restored from other records, and customers erased, on made-up rows."""

import datetime
import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.plans import erasure

DAY = datetime.date(2024, 3, 20)


def _rows(spark, table, *rows):
    schema = schemas.INPUTS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_erased_customers_leave_no_trace(spark, tmp_path):
    tables = {name: _rows(spark, name) for name in (*erasure.OWNED, *erasure.SHARED)}
    tables["account_feed"] = _rows(
        spark, "account_feed", dict(userID=1, citizenID=" c1 ", accountPayID="001"), dict(userID=2, citizenID="c1", accountPayID="7-8 "),
        dict(userID=3, citizenID="c2", accountPayID="001"), dict(userID=4, citizenID="", accountPayID="9"), dict(userID=5, accountPayID="9"),
    )
    tables["loan_feed"] = _rows(spark, "loan_feed", dict(loanID=1, accountPayID=" 001"), dict(loanID=2, accountPayID="9"), dict(loanID=3))
    transfer = dict(transID=1, fromBankAccount=" 001", toBankAccount="9", content="từ 001, 7-8")
    tables["transaction_feed"] = _rows(spark, "transaction_feed", transfer, transfer, dict(transID=2, fromBankAccount="0010", content="x001 17-8 7-8đ"))
    tables["transfer_messages"] = _rows(spark, "transfer_messages", dict(msgOffset=1, value='{"from": "001", "broken'), dict(msgOffset=2))
    asked = spark.createDataFrame([("c1",), ("",), (None,)], "citizenID string")
    got = {r.dataset: tuple(r)[1:] for r in erasure.erase_customers(tables, asked, str(tmp_path / "a")).collect()}
    assert got == {
        "account_feed": (2, 0, 3), "credit_history": (0, 0, 0), "loan_feed": (1, 0, 2), "saving_feed": (0, 0, 0),
        "transaction_feed": (0, 2, 3), "change_log": (0, 0, 0), "transfer_messages": (0, 1, 2), "api_log_lines": (0, 0, 0),
    }
    clean = {name: spark.read.parquet(f"{tmp_path}/a/{name}.parquet") for name in tables}
    texts = [(r.fromBankAccount, r.toBankAccount, r.content) for r in clean["transaction_feed"].orderBy("transID").collect()]
    assert texts == [(" erased", "9", "từ erased, erased")] * 2 + [("0010", None, "x001 17-8 7-8đ")]
    assert clean["transfer_messages"].where("msgOffset = 1").first().value == '{"from": "erased", "broken'
    again = erasure.erase_customers(clean, asked, str(tmp_path / "b")).collect()
    assert all(r.deleted == r.masked == 0 and r.remaining == got[r.dataset][2] for r in again)
    # Models keep their session, which Spark can't send to tasks once it has observed metrics.
    rows = spark.range(40).select((F.col("id") % 2).cast("double").alias("label"), array_to_vector(F.array(F.col("id") % 2 * 1.0)).alias("features"))
    assert LogisticRegression().fit(rows).transform(rows).where("prediction = label").count() == 40


def test_words_of_texts_are_looked_up_where_they_are_read(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")  # as if the accounts came from a large feed
    try:
        accounts = erasure._sent_to_tasks(spark.createDataFrame([("001",)], "key string"))
        masked = erasure.mask_accounts(spark.createDataFrame([("to 001",), ("to 0011",)], "note string"), accounts)
        assert sorted(r.note for r in masked.collect()) == ["to 0011", "to erased"]
        assert "BroadcastHashJoin" in masked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(threshold)
