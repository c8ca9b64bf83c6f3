"""Loaders for the Parquet tables the jobs read.

Each loader takes the folder that holds the tables and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_lines(spark: SparkSession, folder: str, collections: Sequence[str] | None = None) -> DataFrame:
    """The ``text_lines`` table, optionally limited to some collections."""
    df = read_table(spark, folder, "text_lines")
    if collections is not None:
        df = df.where(F.col("collection").isin(list(collections)))
    return df


def stage_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stage_runs")


def stage_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stage_lines")


def tuples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tuples")


def token_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "token_lists")
