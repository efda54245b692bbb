"""The API log index kept up to date as log files arrive.

Closed log files arrive in a folder, or as new rows of the line table.  A
checkpointed stream indexes the new files only, with the same expressions as the
batch index, partitioned by ``api`` and ``dt``.  The commit log of the file sink,
or the replacement of a repeated batch, makes every line land once across
restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import api_logs
from ledgerspark.session import new_work_dir, use_utc
from ledgerspark.sources import logfiles
from ledgerspark.streaming.transfers import read_stream, run_to_end


def index_log_stream(spark: SparkSession, root: str, sink: str, checkpoint: str) -> None:
    """Index the log lines of every file not yet indexed, then stop."""
    events = api_logs.index_events(read_stream(spark, root, "api_log_lines"))
    run_to_end(
        events.writeStream.format("parquet")
        .partitionBy("api", "dt")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def stream_log_files(spark: SparkSession, folder: str, then: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand the numbered lines of every closed file not yet read to ``then``, with
    the number of their batch, and stop.  A batch may be repeated after a failure."""
    lines = logfiles.with_blocks(spark.readStream.options(**logfiles.OPTIONS).text(folder))
    run_to_end(
        lines.writeStream.foreachBatch(lambda batch, batch_id: then(logfiles.numbered(spark, batch, folder), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def index_log_files(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> None:
    """Index the lines of every closed file not yet indexed, then stop."""

    def index(lines: DataFrame, batch_id: int) -> None:
        api_logs.write_index(api_logs.index_events(lines), os.path.join(sink, f"batch={batch_id}"))

    stream_log_files(spark, folder, index, checkpoint)


def stream_index_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """The streaming log index over all landed lines."""
    use_utc(spark)
    work = new_work_dir(spark, "log-stream")
    sink = os.path.join(work, "events")
    index_log_stream(spark, root, sink, os.path.join(work, "checkpoint"))
    return api_logs.read_index(spark, sink)
