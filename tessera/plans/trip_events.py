"""Batch jobs over the app event stream (``trip_events``).

Redeliveries repeat an event with a later ``received_ts``; the first
received copy is the event.  Everything here aggregates per event or per
trip with grouped aggregates (combined map-side), so a hot zone or trip
never lands in a single task.  The streaming counterparts live in
``tessera.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import seconds_between
from ..operators.latest import first_per_key
from ..sources.tables import load_table

EVENT_COLUMNS = ("event_id", "trip_id", "event_type", "event_ts", "received_ts", "driver_id",
                 "zone_id", "lat", "lon", "payload")
TERMINAL_TYPES = ("completed", "cancelled", "no_show")
MILESTONES = ("requested", "accepted", "arrived", "started")

# Delay buckets (upper bounds exclusive, in seconds) for the lateness report.
DELAY_BUCKETS = (("under_1m", 60), ("1m_to_1h", 3600), ("1h_to_1d", 86400))


def first_copies(events: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """One row per event_id: its first received copy, with ``columns``
    (projected before the reduction so the scan reads only those)."""
    wanted = list(dict.fromkeys(["event_id", "received_ts", *columns]))
    return first_per_key(events.select(*wanted), ["event_id"], ["received_ts"]).select(*columns)


def trip_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's milestones, outcome and wait from its de-duplicated events."""
    ev = first_copies(load_table(spark, data_dir, "trip_events"),
                      ("trip_id", "event_id", "event_type", "event_ts"))
    t = F.col("event_type")
    terminal = t.isin(*TERMINAL_TYPES)
    aggs = [F.min(F.when(t == m, F.col("event_ts"))).alias(f"{m}_ts") for m in MILESTONES]
    aggs += [
        F.min(F.when(terminal, F.col("event_ts"))).alias("ended_ts"),
        F.max(F.when(terminal, F.struct("event_ts", "event_id", "event_type"))).alias("__last"),
        F.count(F.lit(1)).alias("events"),
    ]
    per_trip = ev.groupBy("trip_id").agg(*aggs)
    return per_trip.select(
        "trip_id", *[f"{m}_ts" for m in MILESTONES], "ended_ts",
        F.col("__last.event_type").alias("outcome"),
        seconds_between("requested_ts", "started_ts").alias("wait_s"), "events")


_FIRST_COPIES_SQL = """
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn
    FROM trip_events) WHERE rn = 1)
"""

TRIP_LIFECYCLE_SQL = _FIRST_COPIES_SQL + """
SELECT trip_id,
       min(event_ts) FILTER (WHERE event_type = 'requested') AS requested_ts,
       min(event_ts) FILTER (WHERE event_type = 'accepted') AS accepted_ts,
       min(event_ts) FILTER (WHERE event_type = 'arrived') AS arrived_ts,
       min(event_ts) FILTER (WHERE event_type = 'started') AS started_ts,
       min(event_ts) FILTER (WHERE event_type IN ('completed', 'cancelled', 'no_show')) AS ended_ts,
       arg_max(event_type, (event_ts, event_id))
         FILTER (WHERE event_type IN ('completed', 'cancelled', 'no_show')) AS outcome,
       (epoch_us(min(event_ts) FILTER (WHERE event_type = 'started'))
        - epoch_us(min(event_ts) FILTER (WHERE event_type = 'requested'))) / 1e6 AS wait_s,
       count(*) AS events
FROM ev GROUP BY trip_id
"""


def event_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and redelivered events per event type and delay bucket.

    The delay of an event is its first copy's received_ts minus its
    event_ts.  Copies are counted per event_id first, then events per
    (event_type, bucket).
    """
    ev = load_table(spark, data_dir, "trip_events")
    per_event = ev.groupBy("event_id").agg(
        F.min(F.struct("received_ts", "event_ts", "event_type")).alias("__first"),
        F.count(F.lit(1)).alias("__copies"))
    delay_us = F.unix_micros(F.col("__first.received_ts")) - F.unix_micros(F.col("__first.event_ts"))
    bucket = F.when(delay_us < 0, F.lit("clock_ahead"))
    for name, bound in DELAY_BUCKETS:
        bucket = bucket.when(delay_us < F.lit(bound * 1_000_000), F.lit(name))
    bucket = bucket.otherwise(F.lit("over_1d"))
    return (per_event.select(F.col("__first.event_type").alias("event_type"),
                             bucket.alias("bucket"), "__copies")
            .groupBy("event_type", "bucket")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("__copies") > 1).alias("redelivered")))


EVENT_LATENESS_REPORT_SQL = """
WITH per_event AS (
  SELECT event_id, arg_min(event_type, received_ts) AS event_type,
         epoch_us(min(received_ts)) - epoch_us(arg_min(event_ts, received_ts)) AS delay_us,
         count(*) AS copies
  FROM trip_events GROUP BY event_id)
SELECT event_type,
       CASE WHEN delay_us < 0 THEN 'clock_ahead' WHEN delay_us < 60000000 THEN 'under_1m'
            WHEN delay_us < 3600000000 THEN '1m_to_1h' WHEN delay_us < 86400000000 THEN '1h_to_1d'
            ELSE 'over_1d' END AS bucket,
       count(*) AS events, CAST(count_if(copies > 1) AS BIGINT) AS redelivered
FROM per_event GROUP BY 1, 2
"""


def zone_supply_demand_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand against supply per pickup zone and 15-minute window of event time.

    From the de-duplicated app events: requests (requested events), accepted
    (accepted events), drivers (distinct drivers accepting there) and the
    accept ratio.  The input for surge pricing and driver positioning.
    """
    ev = first_copies(load_table(spark, data_dir, "trip_events"),
                      ("event_id", "event_type", "event_ts", "zone_id", "driver_id"))
    ev = ev.where(F.col("event_type").isin("requested", "accepted"))
    w = F.window("event_ts", "15 minutes")
    accepted = F.col("event_type") == "accepted"
    agg = ev.groupBy(w.alias("w"), "zone_id").agg(
        F.count_if(F.col("event_type") == "requested").alias("requests"),
        F.count_if(accepted).alias("accepted"),
        F.count_distinct(F.when(accepted, F.col("driver_id"))).alias("drivers"))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "zone_id",
        "requests", "accepted", "drivers",
        F.when(F.col("requests") > 0, F.col("accepted") / F.col("requests")).alias("accept_ratio"))


ZONE_SUPPLY_DEMAND_15M_SQL = _FIRST_COPIES_SQL + """
, w AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) AS ws FROM ev
        WHERE event_type IN ('requested', 'accepted'))
SELECT ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end, zone_id,
       CAST(count_if(event_type = 'requested') AS BIGINT) AS requests,
       CAST(count_if(event_type = 'accepted') AS BIGINT) AS accepted,
       count(DISTINCT CASE WHEN event_type = 'accepted' THEN driver_id END) AS drivers,
       CASE WHEN count_if(event_type = 'requested') > 0
            THEN count_if(event_type = 'accepted') / count_if(event_type = 'requested') END
         AS accept_ratio
FROM w GROUP BY ws, zone_id
"""
