"""Read the landed input tables of one data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of ``root`` read with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables of a folder: ``Tables(spark, root).loan_feed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.INPUTS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
