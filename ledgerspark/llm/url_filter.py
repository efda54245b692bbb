"""Allow and block lists for URLs.

Each URL is expanded into expressions, one per host suffix and path prefix.
Expressions meet the rules in an equi-join on the first digits of their
SHA-256 digests; the full digests are then compared and the longest matching
rule decides.  Only expressions are joined, so the lists may be far larger
than memory, and equal URLs are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for null or a URL without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains if the URL's path starts with its
    path.  The longest fitting rule wins, then the longer host, then ``block``.
    ``rule`` is null and ``verdict`` is ``default`` where none fits, as for
    null URLs.  Rules with a null field are ignored; columns of ``pages`` that
    bear one of the added names are replaced."""
    rules = rules.dropna(subset=["host", "path", "verdict"])
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]  # at most the longest path
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*keep).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if not lengths:
        return rows.select("page.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    urls = rows.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    fitting = F.filter(F.array(*map(F.lit, sorted(lengths))), lambda n: n <= F.length("path"))
    expressions = (
        urls.withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(F.transform(fitting, lambda n: F.substring("path", F.lit(1), n))))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .select("host", "path", "digest", F.substring("digest", 1, PREFIX_DIGITS).alias("short"))
    )
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruling"),
        F.length("host").alias("host_length"), _digest(F.col("host"), F.col("path")).alias("full"),
    ).withColumn("listed_short", F.substring("full", 1, PREFIX_DIGITS))
    rank = F.struct(F.length("rule"), "host_length", "ruling")  # "block" sorts after "allow"
    judged = (
        expressions.join(listed, F.col("short") == F.col("listed_short"))
        .where(F.col("digest") == F.col("full"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "ruling"), rank).alias("best"))
    )
    return rows.join(judged, ["host", "path"], "left").select(
        "page.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.ruling", F.lit(default)).alias("verdict"),
    )
