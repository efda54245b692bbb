"""Captured inserts, the review queue and curated names, on rows made up for the tests."""

import datetime
import json

from ledgerspark.operators import changes, curate

NOON = datetime.datetime(2024, 3, 1, 12)


def test_only_new_keys_are_captured(spark):
    kind = "transID long, Amount decimal(12,2), content string, createDate timestamp_ntz"
    old = spark.createDataFrame([(1, None, "a", NOON)], kind)
    new = old.unionByName(spark.createDataFrame([(1, None, "changed", NOON), (2, None, None, NOON), (2, None, None, NOON)], kind))
    (row,) = changes.capture_inserts(old, new, "transID").collect()
    assert (row.transID, row.operation, row.old_data) == (2, "INSERT", None)
    assert json.loads(row.new_data) == {"transid": 2, "amount": None, "content": None, "createdate": "2024-03-01T12:00:00"}


def test_names_and_addresses_are_cleaned(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/account_feed.parquet").limit(1)
    row = feed.first().asDict() | {
        "firstname": "  \u0110\u1ed7 ", "middlename": None, "lastname": "Nguy\u1ec5n\u00a0",
        "placeOfPermanent": "Ph\u01b0\u1eddng 1 - Qu\u1eadn 3", "citizenID": " 012 ",
    }
    got = curate.curate_accounts(spark.createDataFrame([row], feed.schema)).first()
    assert (got.firstname, got.middlename, got.lastname) == ("do", None, "nguyen")
    assert (got.ward, got.district, got.city, got.citizenID) == ("phuong 1", "quan 3", None, "012")
