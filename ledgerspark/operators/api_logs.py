"""API log analytics: parse, filter, tag and index log lines; request
durations from REPORT lines.

Every step is a native column expression over one line, so parsing runs
inside whole-stage code generation and needs no shuffle; the index is
written partitioned by ``api`` and ``dt`` so that queries for one endpoint
and day read one folder.  The same expressions serve the batch index and the
streaming index, which therefore agree line for line.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import new_work_dir, use_utc
from ledgerspark.sources.tables import read_table

# 'yyyy-MM-dd HH:mm:ss', a blank, a level word, ': ' and the rest.
LINE_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+): (.*)$"
# A log file is named '<api>_dd_MM_yyyy.log' after the day its server started.
FILE_PATTERN = r"([^/]*)_(\d{2}_\d{2}_\d{4})\.log$"
INDEXED_APIS = ("login", "register", "loan", "savingdeposit", "transaction")
LIFECYCLE_WORDS = ("START", "END", "REPORT")
REPORT_PREFIX = "REPORT RequestId: "
INDEX_COLUMNS = ("api", "dt", "filePath", "lineNo", "ts", "loglevel", "data", "parsed", "response")


def parse_lines(lines: DataFrame) -> DataFrame:
    """``api``, the file's day, and the parsed ``ts``, ``loglevel`` and
    ``data`` of each line; a line of any other shape has ``parsed`` false
    and NULL parts."""
    shaped = F.col("line").rlike(LINE_PATTERN)
    ts = F.when(shaped, F.try_to_timestamp(F.regexp_extract("line", LINE_PATTERN, 1), F.lit("yyyy-MM-dd HH:mm:ss")))
    parsed = shaped & ts.isNotNull()
    return lines.select(
        "filePath",
        "lineNo",
        F.regexp_extract("filePath", FILE_PATTERN, 1).alias("api"),
        F.try_to_timestamp(F.regexp_extract("filePath", FILE_PATTERN, 2), F.lit("dd_MM_yyyy")).cast("date").alias("_file_day"),
        F.when(parsed, ts.cast("timestamp_ntz")).alias("ts"),
        F.when(parsed, F.regexp_extract("line", LINE_PATTERN, 2)).alias("loglevel"),
        F.when(parsed, F.regexp_extract("line", LINE_PATTERN, 3)).alias("data"),
        parsed.alias("parsed"),
    )


def response_flag(api: Column, level: Column, data: Column) -> Column:
    """Whether the request succeeded, as far as its log line tells."""
    failed_call = (level == "ERROR") | data.contains("-1")
    return (
        F.when(api.isin("login", "transaction"), ~failed_call)
        .when(api == "register", F.when(data.contains("False"), False).when(data.contains("True"), True))
    )


def index_events(lines: DataFrame) -> DataFrame:
    """Log events of the indexed APIs without request life-cycle lines,
    tagged with ``response`` and the day ``dt``."""
    p = parse_lines(lines).where(F.col("api").isin(*INDEXED_APIS))
    lifecycle = F.lit(False)
    for word in LIFECYCLE_WORDS:
        lifecycle = lifecycle | F.col("data").contains(word)
    kept = p.where(~(F.col("parsed") & lifecycle))
    return kept.select(
        "api",
        F.coalesce(F.to_date("ts"), F.col("_file_day")).alias("dt"),
        "filePath",
        "lineNo",
        "ts",
        "loglevel",
        "data",
        "parsed",
        F.when(F.col("parsed"), response_flag(F.col("api"), F.col("loglevel"), F.col("data"))).alias("response"),
    )


def request_durations(lines: DataFrame) -> DataFrame:
    """One row per REPORT line: request id and duration in milliseconds
    (NULL when the request raised and logged none)."""
    p = parse_lines(lines).where(F.col("parsed") & F.col("data").startswith(REPORT_PREFIX))
    rid = F.regexp_extract("data", r"^REPORT RequestId: ([^ ]*)", 1)
    duration = F.regexp_extract("data", r"Duration: ([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?) ms", 1)
    return p.select(
        "filePath",
        "lineNo",
        "api",
        rid.alias("request_id"),
        "ts",
        F.when(duration != "", duration.try_cast("double")).alias("duration_ms"),
    )


def api_health(lines: DataFrame) -> DataFrame:
    """Requests, errors, rejected requests and response times per API and day.

    The quantiles are durations that occur; Spark merges them from counts per
    distinct duration."""
    day = F.to_date("ts").alias("dt")
    durations = request_durations(lines).groupBy("api", day).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("duration_ms").isNull()).alias("errors"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY duration_ms)").alias("p95_ms"),
    )
    rejected = index_events(lines).where("response = false AND loglevel <> 'ERROR'").groupBy("api", "dt").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    return durations.join(rejected, ["api", "dt"], "left").select(
        "api", "dt", "requests", "errors", F.coalesce("rejected", F.lit(0)).alias("rejected"), "p50_ms", "p95_ms"
    )


def write_index(events: DataFrame, path: str) -> None:
    """One file per endpoint and day, or a few where a day is large."""
    events.hint("rebalance", "api", "dt").write.mode("overwrite").partitionBy("api", "dt").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


def index_api_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Index every landed log line, stored by endpoint and day."""
    use_utc(spark)
    path = os.path.join(new_work_dir(spark, "log-index"), "events")
    write_index(index_events(read_table(spark, root, "api_log_lines")), path)
    return read_index(spark, path)


def api_health_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic, errors, rejections and response times of each API."""
    use_utc(spark)
    return api_health(read_table(spark, root, "api_log_lines"))


def request_durations_job(spark: SparkSession, root: str) -> DataFrame:
    """Duration of every logged request."""
    use_utc(spark)
    return request_durations(read_table(spark, root, "api_log_lines"))


# Reference statements over the landed line table, for checking the jobs.
_LINE_RE = LINE_PATTERN
_FILE_RE = FILE_PATTERN
_PARSED_LINES_SQL = f"""
WITH shaped AS (
  SELECT filePath, lineNo, line,
         regexp_extract(filePath, '{_FILE_RE}', 1) AS api,
         CAST(try_strptime(regexp_extract(filePath, '{_FILE_RE}', 2), '%d_%m_%Y') AS DATE) AS file_day,
         regexp_matches(line, '{_LINE_RE}') AS shaped
  FROM api_log_lines
), timed AS (
  SELECT *, CASE WHEN shaped THEN try_strptime(regexp_extract(line, '{_LINE_RE}', 1), '%Y-%m-%d %H:%M:%S') END AS t
  FROM shaped
)
SELECT filePath, lineNo, api, file_day,
       COALESCE(shaped AND t IS NOT NULL, false) AS parsed,
       CASE WHEN t IS NOT NULL THEN t END AS ts,
       CASE WHEN t IS NOT NULL THEN regexp_extract(line, '{_LINE_RE}', 2) END AS loglevel,
       CASE WHEN t IS NOT NULL THEN regexp_extract(line, '{_LINE_RE}', 3) END AS data
FROM timed
"""

INDEX_API_LOGS_SQL = f"""
WITH p AS ({_PARSED_LINES_SQL})
SELECT api, COALESCE(CAST(ts AS DATE), file_day) AS dt, filePath, lineNo, ts, loglevel, data, parsed,
       CASE WHEN NOT parsed THEN NULL
            WHEN api IN ('login', 'transaction') THEN NOT (loglevel = 'ERROR' OR contains(data, '-1'))
            WHEN api = 'register' THEN CASE WHEN contains(data, 'False') THEN false
                                            WHEN contains(data, 'True') THEN true END
       END AS response
FROM p
WHERE api IN ('login', 'register', 'loan', 'savingdeposit', 'transaction')
  AND NOT (parsed AND (contains(data, 'START') OR contains(data, 'END') OR contains(data, 'REPORT')))
"""

REQUEST_DURATIONS_SQL = f"""
WITH p AS ({_PARSED_LINES_SQL})
SELECT filePath, lineNo, api,
       regexp_extract(data, '^REPORT RequestId: ([^ ]*)', 1) AS request_id,
       ts,
       TRY_CAST(NULLIF(regexp_extract(data, 'Duration: ([0-9]+(?:\\.[0-9]+)?(?:[eE][-+]?[0-9]+)?) ms', 1), '') AS DOUBLE)
         AS duration_ms
FROM p
WHERE parsed AND starts_with(data, 'REPORT RequestId: ')
"""
