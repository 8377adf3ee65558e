"""Replaying a table as a file stream, in the order of one column.

Backfills feed stored rows through the same Structured Streaming job that reads
live files.  The rows are written in ordered slices, each by many tasks, and the
stream runs over a slice before the next one is written: every micro-batch then
holds later rows than the one before it.  How many slices there are follows from
the number of rows, and results must not depend on it: jobs compare rows, not
batches.

The slices' bounds are saved first, and a slice that was written completely is
never written again, so a replay that was stopped goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from ..operators.writes import path_exists

ROWS_PER_SLICE = 20_000_000


def _numeric(c: Column, data_type) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def _saved_bounds(df: DataFrame, key: Column, folder: str, rows_per_slice: int) -> list[float]:
    spark, path = df.sparkSession, f"{folder}/bounds"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        slices = -(-df.count() // rows_per_slice)
        shares = [i / slices for i in range(1, slices)]
        bounds = df.select(F.percentile_approx(key, shares, 10000)).first()[0] if shares else None
        rows = [(float(b),) for b in sorted(set(bounds or []))]
        spark.createDataFrame(rows, "bound double").coalesce(1).write.mode("overwrite").parquet(path)
    return sorted(r[0] for r in spark.read.schema("bound double").parquet(path).collect())


def replay(df: DataFrame, order_by: str, folder: str, consume: Callable[[], None],
           rows_per_slice: int = ROWS_PER_SLICE) -> None:
    """Write ``df`` under ``folder`` slice by slice of ``order_by`` and call
    ``consume`` after each; it should run a stream from ``replayed_stream`` over
    everything available.  Rows whose ordering value is null come first.
    """
    key = _numeric(F.col(order_by), df.schema[order_by].dataType)
    edges = [None, *_saved_bounds(df, key, folder, rows_per_slice), None]
    last = len(edges) - 2
    for i, (lower, upper) in enumerate(zip(edges, edges[1:])):
        path = f"{folder}/rows/{i:06d}"
        written = path_exists(df.sparkSession, f"{path}/_SUCCESS")
        if not written:
            above = F.lit(True) if lower is None else key > lower
            below = F.lit(True) if upper is None else key <= upper
            first = key.isNull() if i == 0 else F.lit(False)
            df.where((above & below) | first).write.mode("overwrite").parquet(path)
        # a written slice was consumed before the next one was written
        if not written or i == last or not path_exists(df.sparkSession, f"{folder}/rows/{i + 1:06d}"):
            consume()


def replayed_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The stream of the slices that ``replay`` writes under ``folder``."""
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .parquet(f"{folder}/rows"))
