"""Partitioned table writes that replace only the partitions they should."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import new_work_path


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work space and read again, so that
    nothing before it is ever computed twice."""
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: it is there with all of its text, or not at all."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}-{uuid.uuid4().hex}")
    out = files.create(unfinished)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(unfinished, target):
        raise OSError(f"could not write {path}")


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                     fmt: str = "parquet", replace_all: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions
    present in ``df`` or, with ``replace_all``, the whole table: partitions that no
    longer have rows go too.

    Rows are rebalanced on the partition columns first: each output partition gets
    few files, and adaptive execution splits a partition value that holds a large
    share of the rows over several tasks instead of one.
    """
    cols = list(partition_by)
    (df.hint("rebalance", *cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
       .partitionBy(*cols)
       .format(fmt)
       .save(path))


def replace_dates(df: DataFrame, path: str, column: str, dates: Sequence) -> None:
    """Replace the partitions of these dates with the rows of ``df``, which has no
    other dates.  A date without rows becomes an empty partition; all others stay."""
    write_partitions(df, path, [column])
    filled = {r[0] for r in df.select(column).distinct().collect()}
    empty = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for date in dates:
        if date not in filled and path_exists(df.sparkSession, f"{path}/{column}={date}"):
            empty.write.mode("overwrite").parquet(f"{path}/{column}={date}")


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder back with a fixed schema (partition columns
    included), so partition values keep their declared types."""
    return spark.read.schema(schema).format(fmt).load(path)
