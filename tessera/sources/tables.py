"""Reading the Parquet tables the jobs start from.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reads are
lazy: Catalyst prunes columns and pushes filters into the scan, so a job that
selects two columns of a wide table reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))

