"""Tables appended to by micro-batches and merged on the way."""

import os

from ledgerspark.sources import paths
from ledgerspark.streaming.batch_table import BatchTable, current_folders, read_batches


def _rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def _held(spark, path):
    return sorted(r.v for r in read_batches(spark, path, _rows(spark).schema).collect())


def test_many_batches_stay_in_few_folders(spark, tmp_path):
    path = str(tmp_path / "t")
    table = BatchTable(path, fan_in=3)
    assert _held(spark, path) == []
    for batch in range(0, 26, 2):  # ids with gaps, as batches without rows leave them
        table.append(_rows(spark, batch, batch + 1), batch)
        assert len(current_folders(spark, path)) <= 3 * 4
    assert _held(spark, path) == list(range(26))
    assert len(os.listdir(path)) <= 3 * 4 + 3


def test_replayed_and_unfinished_batches_count_once(spark, tmp_path):
    path = str(tmp_path / "t")
    table = BatchTable(path, fan_in=3)
    for batch in range(3):
        table.append(_rows(spark, batch), batch)
    table.append(_rows(spark, 2), 2)
    assert _held(spark, path) == [0, 1, 2]
    # A merge that was cut off before Spark marked it complete.
    _rows(spark, 0, 1).write.parquet(f"{path}/level1-0-2")
    os.remove(f"{path}/level1-0-2/_SUCCESS")
    assert _held(spark, path) == [0, 1, 2]
    restarted = BatchTable(path, fan_in=3)
    restarted.append(_rows(spark, 3), 3)
    assert _held(spark, path) == [0, 1, 2, 3]
    assert current_folders(spark, path) == [(1, 0, 2), (0, 3, 3)]
    assert paths.exists(spark, f"{path}/level0-0-0")  # written by the earlier run: skipped, not removed
