"""Alerts for trip requests that no driver accepts in time.

An alert reports something that did not happen, so it is due only once the stream has
passed the end of the request's waiting time.  Each micro-batch moves the clock, the
greatest received_ts so far, and decides the requests whose time ran out since the last
one.  What it needs to know of earlier batches are the events of the last 70 minutes,
which the de-duplicated sink holds by day; no other state is kept, and none grows.

Clock and alerts are written under the micro-batch's id.  A batch that is repeated after
a stop reads the clock of the batches before it and replaces its own alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.replay import ROWS_PER_SLICE, replay, replayed_stream
from ..sources.tables import load_table
from .dedupe import dedupe_batch, kept_between
from .jobs import REDELIVERY_WINDOW_SECONDS, _read_batches, _write_batch

WAIT = dt.timedelta(minutes=10)     # for a driver to accept
EARLY = dt.timedelta(minutes=60)    # by which an acceptance can reach us before its request
TOO_OLD = dt.timedelta(minutes=30)  # a request received later than this is not acted on

EVENT_COLUMNS = ("event_id", "trip_id", "event_type", "event_ts", "received_ts", "zone_id")
_ALERTS = "event_id STRING, trip_id BIGINT, zone_id BIGINT, requested_ts TIMESTAMP, alert_ts TIMESTAMP"


def unanswered(events: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Alerts that fall due from ``since`` (None: ever) up to, not including, ``until``.

    A request is answered if the trip's last acceptance up to the end of the wait is
    not too early, so one pass over each trip's events in order is enough.
    """
    request = ((F.col("event_type") == "requested") & (F.col("received_ts") < F.lit(until - WAIT))
               & (F.col("received_ts") <= F.col("event_ts") + F.lit(TOO_OLD)))
    acceptance = (F.col("event_type") == "accepted") & F.col("trip_id").isNotNull()
    if since is not None:
        request = request & (F.col("received_ts") >= F.lit(since - WAIT))
        acceptance = acceptance & (F.col("received_ts") >= F.lit(since - WAIT - EARLY))
    wait_over = (Window.partitionBy("trip_id").orderBy(F.unix_micros("received_ts"))
                 .rangeBetween(Window.unboundedPreceding, WAIT // dt.timedelta(microseconds=1)))
    # of an acceptance, only trip and time are shuffled
    asked = [F.when(request, F.col(c)).alias(c) for c in ("event_id", "zone_id", "event_ts")]
    return (events.where(request | acceptance)
            .select("trip_id", "received_ts", request.alias("is_request"), *asked)
            .withColumn("accepted_ts", F.max(F.when(~F.col("is_request"), F.col("received_ts"))).over(wait_over))
            .where(F.col("is_request") & (F.col("accepted_ts").isNull()
                                          | (F.col("accepted_ts") < F.col("received_ts") - F.lit(EARLY))))
            .select("event_id", "trip_id", "zone_id", F.col("event_ts").alias("requested_ts"),
                    (F.col("received_ts") + F.lit(WAIT)).alias("alert_ts")))


def alert_batch(batch: DataFrame, batch_id: int, work: str) -> None:
    """De-duplicate one micro-batch into the sink and write the alerts that it makes due."""
    spark = batch.sparkSession
    first, last = dedupe_batch(batch, batch_id, f"{work}/events", "event_id", "received_ts",
                               REDELIVERY_WINDOW_SECONDS)
    earlier = _read_batches(spark, f"{work}/clock", "clock TIMESTAMP").where(F.col("batch_id") < batch_id)
    since = earlier.agg(F.max("clock")).first()[0]
    until = max((t for t in (since, last) if t is not None), default=None)
    if until is None:
        return
    events = kept_between(spark, f"{work}/events", (since or first) - WAIT - EARLY, until)
    if events is not None:
        # the sink may hold later batches' rows, from a run before a stop
        due = unanswered(events.where(F.col("batch_id") <= batch_id), since, until)
        _write_batch(due, f"{work}/alerts", batch_id)
    _write_batch(spark.range(1).select(F.lit(until).cast("timestamp").alias("clock")), f"{work}/clock", batch_id)


def run_alerts(spark: SparkSession, events: DataFrame, work: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Replay app events in received_ts order and return all alerts that fell due.  A
    rerun on the same ``work`` folder goes on from where the last one stopped."""
    def consume() -> None:
        stream = replayed_stream(spark, f"{work}/source", events.schema).select(*EVENT_COLUMNS)
        (stream.writeStream.foreachBatch(lambda batch, batch_id: alert_batch(batch, batch_id, work))
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    replay(events, "received_ts", f"{work}/source", consume, rows_per_slice)
    return _read_batches(spark, f"{work}/alerts", _ALERTS).drop("batch_id")


def stream_unanswered_requests(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Requests from the app event stream that no driver accepted within ten minutes."""
    events = load_table(spark, data_dir, "trip_events").select(*EVENT_COLUMNS)
    return run_alerts(spark, events, work or new_work_path(spark, "unanswered-requests"))


STREAM_UNANSWERED_REQUESTS_SQL = """
WITH kept AS (
  SELECT * FROM trip_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1)
SELECT event_id, trip_id, zone_id, event_ts AS requested_ts, received_ts + INTERVAL 10 MINUTES AS alert_ts
FROM kept r
WHERE event_type = 'requested' AND received_ts <= event_ts + INTERVAL 30 MINUTES
  AND received_ts + INTERVAL 10 MINUTES < (SELECT max(received_ts) FROM trip_events)
  AND NOT EXISTS (
    SELECT 1 FROM kept a WHERE a.event_type = 'accepted' AND a.trip_id = r.trip_id
      AND a.received_ts BETWEEN r.received_ts - INTERVAL 60 MINUTES AND r.received_ts + INTERVAL 10 MINUTES)
"""
