"""Jobs over the user event log (``events``).

The log is treated as a change stream of per-user state: the latest event
per user is a snapshot, later events are changes to it, and the sequence of
event types per user is a type 2 history that other events can be looked up
against as of their time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import apply_changes, diff_snapshots
from ..operators.history import attach_as_of, build_history
from ..operators.latest import latest_per_key
from ..operators.writes import read_partitioned
from ..session import new_work_path
from ..sources.tables import load_table

EVENT_ORDER = ("ts", "event_id")
EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")


def latest_events(events: DataFrame) -> DataFrame:
    """Each non-null user's last event by (ts, event_id); null ts ranks lowest."""
    return latest_per_key(events, ["user_id"], list(EVENT_ORDER)).select(*EVENT_COLUMNS)


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each user's last event, ordered by time with event id breaking ties."""
    return latest_events(load_table(spark, data_dir, "events"))


LATEST_EVENT_PER_USER_SQL = """
SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL) WHERE rn = 1
"""


def _snapshot_before(events: DataFrame, cutoff: str) -> DataFrame:
    return latest_events(events.where(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")))


def event_snapshot_diff(spark: SparkSession, data_dir: str,
                        old_before: str = "2024-01-10 00:00:00",
                        new_before: str = "2024-01-20 00:00:00") -> DataFrame:
    """Users inserted, deleted or updated between two latest-event snapshots.

    The snapshots are the latest event per user among events before each
    cut-off.  Unchanged users give no row.
    """
    events = load_table(spark, data_dir, "events")
    old = _snapshot_before(events, old_before)
    new = _snapshot_before(events, new_before)
    d = diff_snapshots(old, new, ["user_id"],
                       compare=["event_id", "ts", "event_type", "value", "props"],
                       carry=["event_id"])
    return d.select("user_id", "change", "old_event_id", "new_event_id")


EVENT_SNAPSHOT_DIFF_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts < TIMESTAMP '2024-01-10 00:00:00'),
old AS (SELECT * FROM ranked WHERE rn = 1),
ranked2 AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts < TIMESTAMP '2024-01-20 00:00:00'),
new AS (SELECT * FROM ranked2 WHERE rn = 1)
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       CASE WHEN n.user_id IS NULL THEN 'deleted'
            WHEN o.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.event_id AS old_event_id, n.event_id AS new_event_id
FROM old o FULL OUTER JOIN new n ON o.user_id = n.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL
   OR o.event_id IS DISTINCT FROM n.event_id OR o.ts IS DISTINCT FROM n.ts
   OR o.event_type IS DISTINCT FROM n.event_type OR o.value IS DISTINCT FROM n.value
   OR o.props IS DISTINCT FROM n.props
"""


def events_change_apply(spark: SparkSession, data_dir: str,
                        split_at: str = "2024-01-15 00:00:00",
                        out_path: str | None = None) -> DataFrame:
    """Apply later events as a change log to the latest-event snapshot.

    Base: latest event per user before ``split_at``; changes: events at or
    after it.  Per user the last change wins; an ``error`` event deletes the
    user.  The result is written as a new snapshot folder (the base is never
    modified) and read back.
    """
    events = load_table(spark, data_dir, "events")
    cut = F.lit(split_at).cast("timestamp_ntz")
    base = latest_events(events.where(F.col("ts") < cut))
    changes = events.where((F.col("ts") >= cut) & F.col("user_id").isNotNull())
    result = apply_changes(base, changes, ["user_id"], list(EVENT_ORDER),
                           is_delete=F.col("event_type") == "error")
    path = out_path or new_work_path(spark, "events_snapshot")
    result.write.mode("errorifexists").parquet(path)
    return read_partitioned(spark, path, result.schema)


EVENTS_CHANGE_APPLY_SQL = """
WITH base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
    FROM events WHERE user_id IS NOT NULL AND ts < TIMESTAMP '2024-01-15 00:00:00') WHERE rn = 1),
chg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
    FROM events WHERE user_id IS NOT NULL AND ts >= TIMESTAMP '2024-01-15 00:00:00') WHERE rn = 1)
SELECT event_id, ts, user_id, event_type, value, props FROM base
WHERE user_id NOT IN (SELECT user_id FROM chg)
UNION ALL
SELECT event_id, ts, user_id, event_type, value, props FROM chg
WHERE event_type IS DISTINCT FROM 'error'
"""


def type_history(events: DataFrame) -> DataFrame:
    """Type 2 versions of each user's event type (runs of equal type collapse)."""
    states = events.where(F.col("user_id").isNotNull()).select("user_id", "ts", "event_id",
                                                               "event_type")
    h = build_history(states, ["user_id"], "ts",
                      list(EVENT_ORDER), ["event_type"], carry=["event_id"])
    return h.select("user_id", F.col("event_id").alias("first_event_id"), "event_type",
                    "valid_from", "valid_to", "is_current")


def event_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of each user's event type with half-open validity."""
    return type_history(load_table(spark, data_dir, "events"))


EVENT_TYPE_HISTORY_SQL = """
WITH e AS (
  SELECT user_id, event_id, event_type, ts,
         lag(event_type) OVER w AS prev_type, row_number() OVER w AS rn
  FROM events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST)),
v AS (SELECT * FROM e WHERE rn = 1 OR prev_type IS DISTINCT FROM event_type)
SELECT user_id, event_id AS first_event_id, event_type, ts AS valid_from,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST) IS NULL AS is_current
FROM v
"""


def purchases_as_of_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the user's non-purchase event type valid at its time."""
    events = load_table(spark, data_dir, "events")
    history = type_history(events.where(~F.col("event_type").eqNullSafe("purchase")))
    purchases = events.where(F.col("event_type") == "purchase").select(
        "event_id", "user_id", "ts", "value")
    versions = history.select("user_id", "first_event_id", "valid_from", "valid_to",
                              F.col("event_type").alias("prior_type"))
    out = attach_as_of(purchases, versions, ["user_id"], "ts", "valid_from", "valid_to",
                       take=["prior_type"], tie=["first_event_id"])
    return out.select("event_id", "user_id", "ts", "value", "prior_type")


PURCHASES_AS_OF_EVENT_TYPE_SQL = """
WITH e AS (
  SELECT user_id, event_id, event_type, ts,
         lag(event_type) OVER w AS prev_type, row_number() OVER w AS rn
  FROM events WHERE user_id IS NOT NULL AND event_type IS DISTINCT FROM 'purchase'
  WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST)),
v AS (SELECT * FROM e WHERE rn = 1 OR prev_type IS DISTINCT FROM event_type),
h AS (SELECT user_id, event_id AS first_event_id, event_type, ts AS valid_from,
             lead(ts) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST) AS valid_to FROM v),
p AS (SELECT row_number() OVER () AS pid, event_id, user_id, ts, value FROM events
      WHERE event_type = 'purchase'),
m AS (
  SELECT p.pid, h.event_type,
         row_number() OVER (PARTITION BY p.pid ORDER BY h.first_event_id DESC) AS rn
  FROM p JOIN h ON p.user_id = h.user_id AND h.valid_from <= p.ts
               AND (h.valid_to IS NULL OR p.ts < h.valid_to))
SELECT p.event_id, p.user_id, p.ts, p.value, m.event_type AS prior_type
FROM p LEFT JOIN m ON p.pid = m.pid AND m.rn = 1
"""
