"""Split exports, warehouse creation and the daily load."""

import pytest

from ledgerspark import schemas
from ledgerspark.plans import warehouse as W
from ledgerspark.plans.views import Warehouse
from ledgerspark.session import new_work_dir
from ledgerspark.sources import csvio


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", schemas.DAILY_TABLES)
def test_split_csv_round_trip_is_exact(spark, data_dir, name):
    # The odd folder has NULLs, padding and repeated rows, which CSV must keep.
    root = f"{data_dir}/odd"
    wh = Warehouse(spark, root)
    direct = W.split_with_day(wh, name).drop("dt")
    back = getattr(W, f"split_{name}_job")(spark, root)
    assert back.columns == [f.name for f in W.split_columns(name).fields]
    _same(direct, back)


def test_create_warehouse_is_idempotent(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    cat = W.WarehouseCatalog.fresh(spark)
    first = {r.table_name: r.row_count for r in W.create_warehouse(spark, cat, wh.banks, wh.purposes).collect()}
    again = {r.table_name: r.row_count for r in W.create_warehouse(spark, cat, wh.banks, wh.purposes).collect()}
    assert first == again
    assert first["bank"] == 20 and first["payment_type"] == 10
    assert all(first[t] == 0 for t in ("credithistory",) + schemas.DAILY_TABLES)
    cat.drop()
    assert not any(spark.catalog.tableExists(f"{cat.database}.{t}") for t in W.ALL_TABLES)


def test_reload_replaces_days(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    cat = W.WarehouseCatalog.fresh(spark)
    W.create_warehouse(spark, cat, wh.banks, wh.purposes)
    once = {r.table_name: r.row_count for r in W.load_days(spark, cat, wh, new_work_dir(spark, "split")).collect()}
    twice = {r.table_name: r.row_count for r in W.load_days(spark, cat, wh, new_work_dir(spark, "split")).collect()}
    assert once == twice
    for name in schemas.DAILY_TABLES:
        assert once[name] == W.split_with_day(wh, name).count()


def test_reset_drops_the_rows_too(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    cat = W.WarehouseCatalog.fresh(spark)
    W.create_warehouse(spark, cat, wh.banks, wh.purposes)
    cat.drop()
    cat.create()
    assert all(r.row_count == 0 for r in cat.row_counts().collect())


def test_quality_gate_stores_the_counts_and_fails_on_an_empty_table(spark, tmp_path):
    counts = spark.createDataFrame([("loan", 3), ("accountinfo", 0)], "table_name string, row_count bigint")
    with pytest.raises(W.EmptyTableError):
        W.check_row_counts(counts, str(tmp_path / "counts"))
    assert {r.table_name: r.passed for r in spark.read.parquet(str(tmp_path / "counts")).collect()} == {
        "loan": True, "accountinfo": False,
    }


def test_odd_text_survives_csv_that_many_tasks_share(spark, tmp_path):
    """Made-up text with line breaks, backslashes, quotes and marks that look coded."""
    texts = ["a\nb", "\r\n", "\\n", "\\\\n", "\\", "\\N", "", None, ' "x", \n y\\', "é\u2028z", "\\\n\\r"]
    rows = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(6000)], "id int, text string").coalesce(1)
    csvio.export_csv(rows, str(tmp_path / "out"), partition_by=None)
    option = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(option)
    spark.conf.set(option, "10000")
    try:
        back = csvio.read_csv_by_name(spark, str(tmp_path / "out"), rows.schema, extra=(), coded=True)
        assert back.rdd.getNumPartitions() > 3
        assert sorted((r.id, r.text) for r in back.collect()) == [(i, texts[i % len(texts)]) for i in range(6000)]
    finally:
        spark.conf.set(option, before)
