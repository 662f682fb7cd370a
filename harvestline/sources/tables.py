"""Readers for the job's input tables, always with their fixed schemas.

The tables live as Parquet under one folder (``<tables_dir>/<name>.parquet``,
a file or a folder of part files). Reading with the declared schema keeps the
scan independent of what a writer happened to infer, and lets Catalyst push
filters and column selections straight into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestline import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder.

    ``Tables(spark, d).file_responses`` is a plain DataFrame; nothing is read
    until an action runs, and only the columns a job selects are scanned.
    """

    def __init__(self, spark: SparkSession, tables_dir: str) -> None:
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
