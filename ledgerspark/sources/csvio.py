"""Header CSV exchange files.

NULL is written and read as ``\\N`` on both sides, so an empty string and a
NULL stay different, and values keep their padding.  In exported text a line
break is written as ``\\n`` or ``\\r`` and a backslash as two, so a record is
always one line and Spark reads a large file with many tasks.  Files of others
may hold quoted values that span lines; those are read whole.  Reading binds
columns by header name, never by position, and casts each to the declared type
(a value that does not parse fails the load under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARK = r"\N"


def one_line(c: Column) -> Column:
    """Text with its backslashes and line breaks written as two characters each."""
    coded = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    coded = F.replace(F.replace(coded, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.when(c.rlike(r"[\\\n\r]"), coded).otherwise(c)


def as_written(c: Column) -> Column:
    """The text that ``one_line`` has coded."""
    breaks = lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.when(c.contains("\\"), F.array_join(F.transform(F.split(c, r"\\\\", -1), breaks), "\\")).otherwise(c)


def export_csv(df: DataFrame, path: str, partition_by: str | None = "dt") -> None:
    """Write ``df`` as header CSV, one folder per day, replacing the days present."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    coded = df.select(*[one_line(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])
    w = (
        coded.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", NULL_MARK)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("partitionOverwriteMode", "dynamic")
    )
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    extra: tuple[str, ...] = ("dt",),
    null_value: str = NULL_MARK,
    strict: bool = True,
    coded: bool = False,
) -> DataFrame:
    """Read header CSV as text and bind every declared column by its header name.
    ``coded`` files are those of ``export_csv``, which many tasks can share."""
    raw = _read_text(spark, path, null_value, whole=not coded)
    if coded:
        raw = raw.select(*[F.col(c) if c in extra else as_written(F.col(c)).alias(c) for c in raw.columns])
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    cols: list[Column] = [_typed(F.col(f.name), f.dataType.simpleString(), strict).alias(f.name) for f in schema.fields]
    cols += [F.col(c) for c in extra if c in present]
    return raw.select(*cols)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV whose column types follow from all its values.

    A column is ``int`` if every non-empty value is plain digits, with at most
    a leading minus, that fit 32 bits; else ``double`` if every one is a
    number; else ``string``, with the text unchanged.  Empty text is NULL."""
    raw = _read_text(spark, path, "")
    text = raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])
    fits = []
    for i, c in enumerate(text.columns):
        value = F.col(f"`{c}`")
        whole = value.rlike(r"^-?[0-9]+$") & value.try_cast("int").isNotNull()
        number = value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(NaN|[+-]?Infinity)$")
        fits += [F.count_if(value.isNotNull() & ~fit).alias(f"{k}{i}") for k, fit in (("i", whole), ("d", number))]
    other = text.agg(*fits).first()
    kinds = ["int" if not other[f"i{i}"] else "double" if not other[f"d{i}"] else "string" for i in range(len(text.columns))]
    return text.select(*[F.col(f"`{c}`").cast(k).alias(c) for c, k in zip(text.columns, kinds)])


def _read_text(spark: SparkSession, path: str, null_value: str, whole: bool = True) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("multiLine", whole)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )


def _typed(c: Column, type_name: str, strict: bool) -> Column:
    if type_name == "string":
        return c
    return c.cast(type_name) if strict else c.try_cast(type_name)
