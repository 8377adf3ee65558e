"""Structured Streaming jobs over the event tables.

Every job reads files as a stream and keeps its progress in a checkpoint folder
under the session's ``spark.checkpoint.dir``.  Each micro-batch writes what it adds
under its own batch id; a batch replayed after a stop replaces its own output, so a
restarted job neither repeats nor loses rows.

Lateness is decided row by row, from the rows' own times, never from where a
micro-batch happens to end: results do not depend on how the input was cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import to_utc_instant
from ..operators.writes import path_exists
from ..session import new_work_path
from ..sources.replay import ROWS_PER_SLICE, replay, replayed_stream
from ..sources.tables import load_table
from .dedupe import dedupe_into, read_kept

EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")
TRIP_EVENT_COLUMNS = ("event_id", "trip_id", "event_type", "event_ts", "received_ts",
                      "driver_id", "zone_id", "lat", "lon", "payload")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    schema = f"{schema}, batch_id BIGINT"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- user events ------------------------------------------------------------

def events_as_utc(stream: DataFrame) -> DataFrame:
    """The events stream with ``ts`` read as a UTC instant (TIMESTAMP)."""
    return stream.withColumn("ts", to_utc_instant("ts"))


def dedupe_event_stream(spark: SparkSession, events: DataFrame, delay_seconds: int = 3600,
                        work: str | None = None, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Drop redelivered events: replay ``events`` as a stream in ts order and
    keep a row unless the same event_id was kept at most the delay earlier.
    Returns the de-duplicated rows once the stream is exhausted; a rerun on the
    same ``work`` folder goes on from where the last one stopped."""
    work = work or new_work_path(spark, "events_dedupe")
    schema = events_as_utc(events).select(*EVENT_COLUMNS).schema

    def consume() -> None:
        stream = events_as_utc(replayed_stream(spark, f"{work}/source", events.schema))
        dedupe_into(stream.select(*EVENT_COLUMNS), f"{work}/sink", f"{work}/checkpoint",
                    "event_id", "ts", delay_seconds).awaitTermination()

    replay(events, "ts", f"{work}/source", consume, rows_per_slice)
    return read_kept(spark, f"{work}/sink", schema).select(*EVENT_COLUMNS)


HOURLY_LATENESS = "INTERVAL 2 HOURS"
ID_RANGES = 1000  # parts of a micro-batch whose running greatest times are found side by side

_HOURLY_COUNTS = "window_start TIMESTAMP, event_type STRING, events BIGINT, value_sum DECIMAL(38,18)"
_SEEN = "by_id TIMESTAMP, greatest TIMESTAMP"


def greatest_before(rows: DataFrame, order: str, value: str, earlier: Column) -> DataFrame:
    """Add ``seen``: the greatest ``value`` among rows with a smaller ``order``, or
    ``earlier`` if that is greater; null for rows without an ``order``.

    The rows are cut into ranges of ``order``.  A range starts from the greatest value
    of all ranges before it (one row per range, so a small table) and is then
    scanned on its own.
    """
    low, high = rows.agg(F.min(order), F.max(order)).first()
    width = 1 if low is None else (high - low) // ID_RANGES + 1
    ranged = rows.withColumn("__range", F.floor((F.col(order) - F.lit(low or 0)) / width))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.where(F.col("__range").isNotNull()).groupBy("__range").agg(F.max(value).alias("__max"))
              .select("__range", F.max("__max").over(before).alias("__start")))
    within = Window.partitionBy("__range").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(earlier, F.col("__start"), F.max(value).over(within))
    return (ranged.join(F.broadcast(starts), "__range", "left")
            .withColumn("seen", F.when(F.col(order).isNotNull(), seen)).drop("__range", "__start"))


def count_hours(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Add one micro-batch's rows to the hourly counts under its batch id.

    A row is late if its hour ended at least the allowed lateness before the greatest
    ts among rows with a smaller event_id.  From earlier batches, only that
    greatest ts is needed.
    """
    spark = batch.sparkSession
    rows = batch.where(F.col("ts").isNotNull()).select("event_id", "ts", "event_type", "value").persist()
    try:
        prior = (_read_batches(spark, f"{sink}/seen", _SEEN).where(F.col("batch_id") < batch_id)
                 .agg(F.max(F.unix_micros("by_id"))).first()[0])
        earlier = F.timestamp_micros(F.lit(prior).cast("bigint"))
        hour = F.date_trunc("hour", "ts")
        on_time = F.col("seen").isNull() | (
            hour + F.expr("INTERVAL 1 HOUR") > F.col("seen") - F.expr(HOURLY_LATENESS))
        counts = (greatest_before(rows, "event_id", "ts", earlier).where(on_time)
                  .groupBy(hour.alias("window_start"), "event_type")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.sum(F.col("value").cast("decimal(38,18)")).alias("value_sum")))
        _write_batch(counts, f"{sink}/counts", batch_id)
        _write_batch(rows.agg(F.max(F.when(F.col("event_id").isNotNull(), F.col("ts"))).alias("by_id"),
                              F.max("ts").alias("greatest")), f"{sink}/seen", batch_id)
    finally:
        rows.unpersist()


def closed_hours(spark: SparkSession, sink: str) -> DataFrame:
    """The hours that no further row can reach, summed over all micro-batches."""
    greatest = _read_batches(spark, f"{sink}/seen", _SEEN).agg(F.max(F.unix_micros("greatest"))).first()[0]
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    closed = end <= F.timestamp_micros(F.lit(greatest).cast("bigint")) - F.expr(HOURLY_LATENESS)
    return (_read_batches(spark, f"{sink}/counts", _HOURLY_COUNTS).where(closed)
            .groupBy("window_start", "event_type")
            .agg(F.sum("events").alias("events"), F.sum("value_sum").cast("double").alias("value_sum"))
            .select("window_start", end.alias("window_end"), "event_type", "events", "value_sum"))


def hourly_counts(spark: SparkSession, events: DataFrame, work: str,
                  rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Replay ``events`` in event_id order and count them by hour and type."""
    def consume() -> None:
        stream = events_as_utc(replayed_stream(spark, f"{work}/source", events.schema))
        (stream.writeStream.foreachBatch(lambda df, batch_id: count_hours(df, batch_id, f"{work}/sink"))
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    replay(events, "event_id", f"{work}/source", consume, rows_per_slice)
    return closed_hours(spark, f"{work}/sink")


def events_hourly_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Hourly event-time counts per event type over the events table replayed
    as a stream in event_id order; hours still open at the end are not output."""
    return hourly_counts(spark, load_table(spark, data_dir, "events"),
                         work or new_work_path(spark, "events_hourly"))


# --- app events of trips -----------------------------------------------------

REDELIVERY_WINDOW_SECONDS = 24 * 3600  # redeliveries reach the table within a day
LATENESS = "INTERVAL 30 MINUTES"  # events received later than this after their window's end are late

_ZONE_COUNTS = ("window_start TIMESTAMP, window_end TIMESTAMP, zone_id BIGINT, event_type STRING, "
                "driver_id BIGINT, events BIGINT")


def count_zone_windows(kept: DataFrame, batch_id: int, sink: str) -> None:
    """Add one micro-batch's events to the 15-minute counts under its batch id.

    Whether an event is on time depends on its own two times only, so nothing is
    carried from batch to batch, and a device clock that runs ahead closes no
    window.  Counts are kept per driver, which makes distinct drivers a count of
    rows, not a growing set.
    """
    counts = (kept.withColumn("w", F.window("event_ts", "15 minutes"))
              .where(F.col("received_ts") <= F.col("w.end") + F.expr(LATENESS))
              .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "zone_id", "event_type", "driver_id").agg(F.count(F.lit(1)).alias("events")))
    _write_batch(counts, sink, batch_id)


def zone_windows(spark: SparkSession, sink: str) -> DataFrame:
    """All windows, summed over the micro-batches.

    The counts are shuffled once, by window, for both steps: per driver, then over drivers.
    """
    return (_read_batches(spark, sink, _ZONE_COUNTS)
            .repartition("window_start", "zone_id", "event_type")
            .groupBy("window_start", "window_end", "zone_id", "event_type", "driver_id")
            .agg(F.sum("events").alias("events"))
            .groupBy("window_start", "window_end", "zone_id", "event_type")
            .agg(F.sum("events").alias("events"), F.count("driver_id").alias("drivers")))


def run_trip_events(spark: SparkSession, events: DataFrame, work: str, windows: bool = False,
                    rows_per_slice: int = ROWS_PER_SLICE) -> None:
    """Replay app events in received_ts order through the de-duplication stream
    into ``<work>/dedup``; each event's first received copy is kept.  With
    ``windows``, the kept events are counted into ``<work>/windows`` as well."""
    def count(kept: DataFrame, batch_id: int) -> None:
        count_zone_windows(kept, batch_id, f"{work}/windows")

    def consume() -> None:
        stream = replayed_stream(spark, f"{work}/source", events.schema).select(*TRIP_EVENT_COLUMNS)
        dedupe_into(stream, f"{work}/dedup", f"{work}/checkpoint", "event_id", "received_ts",
                    REDELIVERY_WINDOW_SECONDS, then=count if windows else None).awaitTermination()

    replay(events, "received_ts", f"{work}/source", consume, rows_per_slice)


def stream_trip_events_dedupe(spark: SparkSession, data_dir: str,
                              work: str | None = None) -> DataFrame:
    """The app event stream without redeliveries: one row per event_id, its
    first received copy, appended to a table."""
    work = work or new_work_path(spark, "trip_events_dedupe")
    events = load_table(spark, data_dir, "trip_events").select(*TRIP_EVENT_COLUMNS)
    run_trip_events(spark, events, work)
    return read_kept(spark, f"{work}/dedup", events.schema).select(*TRIP_EVENT_COLUMNS)


def stream_trip_event_windows(spark: SparkSession, data_dir: str,
                              work: str | None = None) -> DataFrame:
    """Fifteen-minute counts per zone and event type over the de-duplicated app
    event stream, without events received more than 30 minutes after their
    window's end."""
    work = work or new_work_path(spark, "trip_event_windows")
    events = load_table(spark, data_dir, "trip_events").select(*TRIP_EVENT_COLUMNS)
    run_trip_events(spark, events, work, windows=True)
    return zone_windows(spark, f"{work}/windows")


# Windows the job outputs, with the lateness rule applied row by row: a row
# is late when its window ends at or before the greatest ts among rows with
# a smaller event_id, minus 2 hours; windows still open at the end are not
# output.
EVENTS_HOURLY_STREAM_SQL = """
WITH e AS (
  SELECT event_id, timezone('UTC', ts) AS ts, event_type, value,
         max(timezone('UTC', ts)) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) AS seen
  FROM events WHERE ts IS NOT NULL),
b AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS window_start FROM e)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS events, CAST(sum(CAST(value AS DECIMAL(38, 18))) AS DOUBLE) AS value_sum
FROM b
WHERE seen IS NULL OR window_start + INTERVAL 1 HOUR > seen - INTERVAL 2 HOURS
GROUP BY window_start, event_type
HAVING window_start + INTERVAL 1 HOUR <= (SELECT max(ts) FROM e) - INTERVAL 2 HOURS
"""

STREAM_TRIP_EVENTS_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn
  FROM trip_events) WHERE rn = 1
"""

STREAM_TRIP_EVENT_WINDOWS_SQL = """
WITH ev AS (""" + STREAM_TRIP_EVENTS_DEDUPE_SQL + """),
w AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) AS ws FROM ev)
SELECT ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end, zone_id, event_type,
       count(*) AS events, count(DISTINCT driver_id) AS drivers
FROM w WHERE received_ts <= ws + INTERVAL 45 MINUTE
GROUP BY ws, zone_id, event_type
"""
