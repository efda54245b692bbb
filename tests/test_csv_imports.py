"""Typed and inferred CSV imports of small files made up for the tests."""

import datetime

import pytest

from ledgerspark.plans import warehouse
from ledgerspark.sources.csvio import read_csv_inferred


def test_credit_rejects_are_counted(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text("clno,citizenID,mortdue,value,derog,delinq,clage,ninq,debtinc\n"
                    "3,A1,12.5,x7,1,,2.5,0,1.25\n4,A2,,100,0,1,1,1,\n")
    typed, rejects = warehouse.read_typed_csv(spark, str(path), "credithistory")
    counts = {r["column"]: r["rejected"] for r in rejects.collect()}
    assert counts["value"] == 1 and sum(counts.values()) == 1
    rows = {r["citizenID"]: r for r in typed.collect()}
    assert rows["A1"]["value"] is None and rows["A1"]["delinq"] is None and float(rows["A1"]["mortdue"]) == 12.5
    assert rows["A2"]["mortdue"] is None and float(rows["A2"]["value"]) == 100


def test_transfer_history_keeps_odd_text_and_is_replaced(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('content,transID,amount,fees,surplus,typeID,method,status,toBankAccount,fromBankAccount,createDate\n'
                    '"a ""b"", \\ c\nd \U0001f642",7,12.50,0,1,x,,,0012," 0034",2024-01-02T03:04:05\n', encoding="utf-8")
    catalog = warehouse.WarehouseCatalog.fresh(spark)
    for _ in range(2):
        rejects = warehouse.import_transfer_history(spark, catalog, str(path), "2024-01-01")
    assert {r["column"] for r in rejects.collect() if r["rejected"]} == {"typeID"}
    (row,) = catalog.read("moneytransaction").collect()
    assert (row.content, row.toBankAccount, row.fromBankAccount) == ('a "b", \\ c\nd \U0001f642', "0012", " 0034")
    assert (row.typeID, row.method, row.createDate) == (None, None, datetime.datetime(2024, 1, 2, 3, 4, 5))


@pytest.mark.parametrize("last, kind", [("7", "int"), ("-2147483648", "int"), ("2147483648", "double"), ("5.0", "double"),
                                        ("1e3", "double"), ("1d", "string"), (" 7", "string"), ("", "int")])
def test_one_value_decides_a_column_type(spark, tmp_path, last, kind):
    path = tmp_path / "x.csv"
    path.write_text("a,b\n" + "1,x\n" * 500 + f"{last},x\n")
    got = read_csv_inferred(spark, str(path))
    assert got.dtypes == [("a", kind), ("b", "string")]
    assert got.where("a IS NULL").count() == (last == "")
