"""Streaming de-duplication within a delay, on the JVM.

Rule: a row is kept unless a row with the same key was kept at most
``delay`` earlier in event time (rows equal in key and time count once).  A
redelivery within the delay is dropped; a copy later than the delay counts
as new.  With copies that all arrive within the delay of the first, this
keeps exactly the first copy of each key.

Spark's ``dropDuplicatesWithinWatermark`` keeps whichever copy a micro-batch
meets first and expires keys only at batch ends, so it can neither promise
the earliest copy nor compare exact times.  ``dedupe_into`` therefore runs
each micro-batch through ``foreachBatch`` as a static plan:

1. the batch is reduced to one row per (key, time);
2. the last kept time of each key is read back from the sink -- only from rows
   within ``delay`` before the batch's earliest time, from the
   few day folders that can hold them (no listing of the whole sink);
3. per key that comes more than once or was kept before, the batch's times are
   folded in order (``aggregate`` over the sorted times, a JVM higher-order
   function) starting from the last kept time, which yields the times to keep;
   the others are dropped.  Keys without a repeat need no such step;
4. the kept rows are written to the sink partitions ``(part_day, batch_id)``
   with dynamic overwrite, so a batch replayed after a restart replaces its
   own output instead of adding copies.

The state is the sink itself, bounded by the delay; the query's checkpoint
holds the source offsets.  Rows with a null key or time are always kept.
A key's rows within one micro-batch are folded in one task; the trigger
bounds that (``maxFilesPerTrigger``), not the table size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ..functions.columns import utc_date
from ..operators.latest import latest_per_key
from ..operators.writes import path_exists

DAY_COLUMN = "part_day"
BATCH_COLUMN = "batch_id"


def keep_times(times: Column, last_kept: Column, delay_seconds: int) -> Column:
    """Fold sorted times from the last kept time: the times to keep."""
    gap = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    start = F.struct(last_kept.alias("last"),
                     F.array().cast("array<timestamp>").alias("kept"))

    def step(acc, t):
        keep = acc["last"].isNull() | (t > acc["last"] + gap)
        return F.when(keep, F.struct(t.alias("last"),
                                     F.array_append(acc["kept"], t).alias("kept"))).otherwise(acc)

    return F.aggregate(times, start, step, lambda acc: acc["kept"])


def kept_between(spark, sink: str, since: dt.datetime, until: dt.datetime, batch_id: int | None = None
                 ) -> DataFrame | None:
    """The sink's rows of the days from ``since`` to ``until``, of batches before
    ``batch_id`` if given; None if there are no such days.

    Only these days' folders are listed and read (one spare day on each side
    guards against the driver's local zone shifting a date), so a look-back stays
    small however long the stream has run.
    """
    first, last = since.date() - dt.timedelta(days=1), until.date() + dt.timedelta(days=1)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    folders = [f for f in (f"{sink}/{DAY_COLUMN}={d.isoformat()}" for d in days) if path_exists(spark, f)]
    if not folders:
        return None
    kept = spark.read.option("basePath", sink).parquet(*folders)
    return kept if batch_id is None else kept.where(F.col(BATCH_COLUMN) < batch_id)


def _prior_kept(spark, sink: str, key: str, ts: str, since: dt.datetime,
                until: dt.datetime, batch_id: int) -> DataFrame | None:
    """Last kept time per key among earlier batches' rows at or after ``since``."""
    kept = kept_between(spark, sink, since, until, batch_id)
    if kept is None:
        return None
    return kept.where(F.col(ts) >= F.lit(since)).groupBy(key).agg(F.max(ts).alias("__last"))


def repeated_times(rows: DataFrame, prior: DataFrame | None, key: str, ts: str, delay_seconds: int) -> DataFrame:
    """The (key, time) pairs to drop, given each key's last kept time in ``prior``."""
    times = rows.select(key, ts, F.count(F.lit(1)).over(Window.partitionBy(key)).alias("__rows"))
    if prior is None:
        times = times.withColumn("__last", F.lit(None).cast("timestamp"))
    else:
        times = times.join(prior, key, "left")
    per_key = (times.where((F.col("__rows") > 1) | F.col("__last").isNotNull()).distinct()
               .groupBy(key, "__last").agg(F.array_sort(F.collect_list(ts)).alias("__times")))
    kept = keep_times(F.col("__times"), F.col("__last"), delay_seconds)
    return per_key.select(key, F.explode(F.array_except("__times", kept)).alias(ts))


def without_repeats(rows: DataFrame, prior: DataFrame | None, key: str, ts: str, delay_seconds: int) -> DataFrame:
    """The rows to keep, given each key's last kept time in ``prior``.

    Whole rows are shuffled once, by key and time, so a key with many rows is spread
    over tasks; only keys and times are brought together by key.
    """
    # no ordering columns: rows equal in key and time differ in the others, which break ties anyway
    one = latest_per_key(rows, [key, ts], [])
    return one.join(repeated_times(rows, prior, key, ts, delay_seconds), [key, ts], "left_anti")


def dedupe_batch(batch: DataFrame, batch_id: int, sink: str, key: str, ts: str,
                 delay_seconds: int) -> tuple[dt.datetime | None, dt.datetime | None]:
    """De-duplicate one micro-batch against the sink and write its kept rows.
    Returns the batch's first and last time."""
    spark = batch.sparkSession
    cols = batch.columns
    batch = batch.persist()
    try:
        passthrough = batch.where(F.col(key).isNull() | F.col(ts).isNull())
        keyed = batch.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        since, until = batch.agg(F.min(ts), F.max(ts)).first()
        out = passthrough
        if since is not None:
            prior = _prior_kept(spark, sink, key, ts, since - dt.timedelta(seconds=delay_seconds), until, batch_id)
            out = out.unionByName(without_repeats(keyed, prior, key, ts, delay_seconds).select(*cols))
        (out.withColumn(DAY_COLUMN, F.coalesce(utc_date(ts), F.lit(dt.date(1970, 1, 1))))
            .withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY_COLUMN, BATCH_COLUMN).parquet(sink))
        return since, until
    finally:
        batch.unpersist()


def dedupe_into(stream: DataFrame, sink: str, checkpoint: str, key: str, ts: str,
                delay_seconds: int, available_now: bool = True,
                then: Callable[[DataFrame, int], None] | None = None):
    """Start the de-duplicating stream into ``sink``; returns the query.

    ``then(kept, batch_id)`` is called with the rows that each micro-batch kept,
    read back from the sink, within the same micro-batch: if that is replayed, so
    is the call, under the same id.

    ``ts`` must be a TIMESTAMP column.  The stream should deliver rows in
    ``ts`` order across micro-batches (as a stream read in arrival order of
    that column does); each batch is then compared with everything kept
    within the delay before it, which makes the result exact.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        dedupe_batch(batch, batch_id, sink, key, ts, delay_seconds)
        if then is not None:
            kept = read_kept(batch.sparkSession, sink, batch.schema)
            then(kept.where(F.col(BATCH_COLUMN) == batch_id).select(*batch.columns), batch_id)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_kept(spark, sink: str, schema: StructType) -> DataFrame:
    """The sink's rows with their day and batch; none before the first batch."""
    schema = StructType([*schema.fields, StructField(DAY_COLUMN, DateType()), StructField(BATCH_COLUMN, LongType())])
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)
