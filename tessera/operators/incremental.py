"""Incremental loads with a saved high-water mark.

A target folder holds the data of each load in a folder of its own and, per
committed load, a mark: the arrival time up to which rows are in::

    <target>/loads/load=<version>/   what that load wrote
    <target>/marks/<version>         version, mark and, for partitioned targets,
                                     the load in which each partition's rows lie

A load writes only its own new folder and then, in one step, its mark.  Until the
mark is there, readers see the target as it was; a run that stops anywhere leaves at
most a folder without a mark, which the next run writes again.  Committed data is
never overwritten, and no committed row is read again from the source.

The folder can live on any shared file system the cluster uses.  A mark is one small
file, written through that file system without a Spark job.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from .writes import path_exists, write_text

MARK_SCHEMA = "version INT, mark STRING, part STRING, load INT"
_MARK_FORMAT = "%Y-%m-%dT%H:%M:%S.%fZ"  # UTC instant, read the same in any session zone
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _load_path(target: str, version: int) -> str:
    return f"{target}/loads/load={version}"


def _last_marks(spark: SparkSession, target: str) -> list:
    if not path_exists(spark, f"{target}/marks"):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/marks")
    marks = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [name for name in (m.getPath().getName() for m in marks) if name.isdigit()]
    if not names:
        return []
    return spark.read.schema(MARK_SCHEMA).json(f"{target}/marks/{max(names, key=int)}").collect()


def last_commit(spark: SparkSession, target: str) -> tuple[int, str | None] | None:
    """(version, mark) of the last committed load, or None for a new target."""
    rows = _last_marks(spark, target)
    return (rows[0]["version"], rows[0]["mark"]) if rows else None


def _commit(spark: SparkSession, target: str, version: int, mark: str | None,
            parts: dict[str, int] | None = None) -> None:
    rows = [{"version": version, "mark": mark, "part": p, "load": load} for p, load in (parts or {None: None}).items()]
    write_text(spark, f"{target}/marks/{version:06d}", "\n".join(map(json.dumps, rows)))


def _after(source: DataFrame, arrival: str, mark: str | None) -> DataFrame:
    arrived = F.col(arrival)
    return source.where(arrived.isNotNull() if mark is None else arrived > F.lit(mark).cast("timestamp"))


def run_incremental(spark: SparkSession, source: DataFrame, arrival: str, target_path: str,
                    merge: Callable[[DataFrame, DataFrame], DataFrame], initial: DataFrame,
                    finalize: Callable[[DataFrame], DataFrame] | None = None,
                    until: dt.datetime | None = None) -> DataFrame:
    """Merge everything that arrived since the saved mark into a new snapshot.

    ``merge(snapshot, rows)`` returns the next snapshot; it gets all pending rows at
    once, so a run writes one snapshot however long ago the last one was.
    ``initial`` is the snapshot before the first load.  ``until`` (a UTC time) leaves
    later arrivals to a later run.  Returns ``finalize`` of the latest snapshot.
    """
    state = last_commit(spark, target_path)
    version, mark = state or (0, None)
    pending = _after(source, arrival, mark)
    if until is not None:
        pending = pending.where(F.col(arrival) <= F.lit(until.strftime(_MARK_FORMAT)).cast("timestamp"))
    newest = pending.agg(F.max(F.unix_micros(arrival))).first()[0]
    snapshot = initial if state is None else \
        spark.read.schema(initial.schema).parquet(_load_path(target_path, version))
    if newest is not None or state is None:
        merged = snapshot if newest is None else merge(snapshot, pending).select(*initial.columns)
        version += 1
        merged.write.mode("overwrite").parquet(_load_path(target_path, version))
        if newest is not None:
            mark = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=newest)).strftime(_MARK_FORMAT)
        _commit(spark, target_path, version, mark)
        snapshot = spark.read.schema(initial.schema).parquet(_load_path(target_path, version))
    return finalize(snapshot) if finalize else snapshot


def pending_days(source: DataFrame, arrival: str, mark: str | None) -> list[dt.date]:
    """UTC days of ``arrival`` holding rows after ``mark``, in order.

    One value per day reaches the driver: the list grows with the time span
    covered, not with the number of rows.
    """
    days = _after(source.select(arrival), arrival, mark).select(utc_date(arrival).alias("d")).distinct()
    return [r["d"] for r in days.orderBy("d").collect()]


STAGE_DAY = "arrival_day"


def stage_by_day(source: DataFrame, arrival: str, mark: str | None, folder: str) -> DataFrame:
    """Write the source rows after ``mark`` once, partitioned by UTC day of
    arrival, and return a reader over them.

    Every batch then reads only its day's partition (partition pruning)
    instead of scanning the whole source again: one pass over the source per
    run, not one per batch.  Staging replaces only the days it writes.
    """
    staged = _after(source, arrival, mark).withColumn(STAGE_DAY, utc_date(arrival))
    (staged.hint("rebalance", STAGE_DAY).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy(STAGE_DAY).parquet(folder))
    return source.sparkSession.read.schema(staged.schema).parquet(folder)


def _touched(staged: DataFrame, arrival: str, days: list[dt.date], partition: Column) -> dict[dt.date, list[str]]:
    """The target partitions that each day's batch falls in, by folder name: a few values
    a day, those of the partition expression and not of the key."""
    before = utc_date(F.timestamp_micros(F.unix_micros(arrival) - 1))  # a batch ends with midnight itself
    day = F.when(before.isin(*days), before).otherwise(F.col(STAGE_DAY))
    found: dict[dt.date, list[str]] = {d: [] for d in days}
    for d, part in staged.select(day, partition.cast("string")).distinct().collect():
        if d in found:
            found[d].append(_NULL_PARTITION if part is None else part)
    return found


def _batch_rows(staged: DataFrame, arrival: str, day: dt.date, mark: str | None,
                end: str) -> DataFrame:
    # A row at exactly the batch end (midnight) sits in the next day's partition.
    rows = staged.where(F.col(STAGE_DAY).isin(day, day + dt.timedelta(days=1))
                        & (F.col(arrival) <= F.lit(end).cast("timestamp")))
    return _after(rows, arrival, mark).drop(STAGE_DAY)


PART_COLUMN = "part_key"


def run_incremental_partitioned(spark: SparkSession, source: DataFrame, arrival: str,
                                target_path: str, partition: Column,
                                merge: Callable[[DataFrame, DataFrame], DataFrame],
                                max_batches: int | None = None) -> DataFrame:
    """Load ``source`` day by day of ``arrival`` into a target partitioned by
    ``partition``, an expression of the merge key only, so that a key never
    changes partition.

    A batch reads the partitions that its rows fall in, by their folders, and
    writes them anew in its own folder; its mark then names, for every partition,
    the load that holds it.  A daily batch costs what it touches, not the whole
    target.  ``max_batches`` stops after that many batches (a later run resumes).
    Returns the target's rows (without the partition column).
    """
    columns = source.columns
    schema = source.withColumn(PART_COLUMN, partition).schema
    rows = _last_marks(spark, target_path)
    version, mark = (rows[0]["version"], rows[0]["mark"]) if rows else (0, None)
    holds = {r["part"]: r["load"] for r in rows if r["part"] is not None}

    def current(parts: list[str]) -> DataFrame:
        paths = [f"{_load_path(target_path, holds[p])}/{PART_COLUMN}={p}" for p in parts if p in holds]
        if not paths:
            return source.limit(0)
        return (spark.read.schema(schema).option("basePath", f"{target_path}/loads")
                .parquet(*paths).select(*columns))

    days = pending_days(source, arrival, mark)[:max_batches]
    staged = stage_by_day(source, arrival, mark, f"{target_path}/staged") if days else None
    touched_on = _touched(staged, arrival, days, partition) if days else {}
    for day in days:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time()).strftime(_MARK_FORMAT)
        batch = _batch_rows(staged, arrival, day, mark, end)
        touched = touched_on[day]
        version += 1
        (merge(current(touched), batch).select(*columns).withColumn(PART_COLUMN, partition)
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(PART_COLUMN).parquet(_load_path(target_path, version)))
        holds |= dict.fromkeys(touched, version)
        _commit(spark, target_path, version, end, holds)
        mark = end
    return current(list(holds))
