"""Driver jobs: the change-data-capture log applied to the driver snapshot,
the drivers' type 2 history, trips joined to the driver version valid at
request time, and pseudonymized exports.

The change log lands out of order (by ``ingested_at``) and with redelivered
copies; every job orders a driver's changes by ``lsn`` and treats copies
(equal lsn) as one change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import collapse_spaces, date_key, null_if_empty, strip_spaces
from ..functions.tokens import PADDED_KEY_TEXT, keyed_token
from ..operators.history import attach_as_of, build_history
from ..operators.incremental import run_incremental
from ..operators.latest import latest_per_key
from ..session import new_work_path
from ..sources.tables import load_table
from .trips import _CURRENT_SQL, clean_trips, latest_reports

DRIVER_COLUMNS = ("driver_id", "full_name", "email", "phone", "city", "tier", "status",
                  "rating", "signup_at", "updated_at")
CHANGE_COLUMNS = ("lsn", "driver_id", "op", "commit_ts", "full_name", "email", "phone",
                  "city", "tier", "status", "rating", "ingested_at")
HISTORY_TRACKED = ("city", "tier", "status")

def last_changes(changes: DataFrame) -> DataFrame:
    """Each driver's change with the greatest lsn, deletes included."""
    return latest_per_key(changes, ["driver_id"], ["lsn"])


def latest_driver_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last change of each driver from the change log."""
    return last_changes(load_table(spark, data_dir, "driver_changes")).select(*CHANGE_COLUMNS)


LATEST_DRIVER_CHANGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY lsn DESC) AS rn
  FROM driver_changes) WHERE rn = 1
"""


def _apply_change_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """One ingestion batch applied to the merge state.

    The state is the driver table plus ``applied_lsn`` (lsn of the change
    that produced the row, null for untouched snapshot rows) and ``deleted``
    (a tombstone left by a delete).  A change is applied only when its lsn is
    greater than the row's applied lsn, so a change that lands late never
    overrides a later one that landed first, and a late update never revives
    a driver deleted by a later change.
    """
    last = last_changes(batch).select(
        "driver_id", *[F.col(c).alias(f"__c_{c}") for c in
                       ("lsn", "op", "commit_ts", "full_name", "email", "phone", "city",
                        "tier", "status", "rating")])
    j = state.join(last, "driver_id", "full_outer")
    newer = F.col("__c_lsn").isNotNull() & (F.col("applied_lsn").isNull()
                                           | (F.col("__c_lsn") > F.col("applied_lsn")))
    is_delete = F.col("__c_op") == "D"

    def pick(c: str):
        return F.when(newer & is_delete, F.lit(None)).when(newer, F.col(f"__c_{c}")).otherwise(F.col(c))

    return j.select(
        "driver_id",
        *[pick(c).alias(c) for c in ("full_name", "email", "phone", "city", "tier", "status",
                                     "rating")],
        "signup_at",
        F.when(newer, F.col("__c_commit_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(newer, F.col("__c_lsn")).otherwise(F.col("applied_lsn")).alias("applied_lsn"),
        F.when(newer, is_delete).otherwise(F.col("deleted")).alias("deleted"))


def merge_driver_changes(spark: SparkSession, data_dir: str,
                         out_path: str | None = None, until: dt.datetime | None = None) -> DataFrame:
    """The current drivers table: the change log upserted into the snapshot.

    Each run applies all changes ingested since the saved mark (up to ``until``, if
    given) at once and writes one new snapshot folder; the input snapshot is
    never modified.  Per driver the change with the greatest lsn wins whatever
    order the changes landed in; a final delete removes the driver.  A stopped
    run is repeated from the last committed snapshot.
    """
    drivers = load_table(spark, data_dir, "drivers").select(*DRIVER_COLUMNS)
    initial = drivers.withColumn("applied_lsn", F.lit(None).cast("bigint")) \
                     .withColumn("deleted", F.lit(False))
    changes = load_table(spark, data_dir, "driver_changes")
    path = out_path or new_work_path(spark, "drivers_current")
    return run_incremental(
        spark, source=changes, arrival="ingested_at", target_path=path,
        merge=_apply_change_batch, initial=initial, until=until,
        finalize=lambda s: s.where(~F.col("deleted")).select(*DRIVER_COLUMNS))


MERGE_DRIVER_CHANGES_SQL = """
WITH last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY lsn DESC) AS rn
    FROM driver_changes) WHERE rn = 1)
SELECT * FROM drivers WHERE driver_id NOT IN (SELECT driver_id FROM last)
UNION ALL
SELECT l.driver_id, l.full_name, l.email, l.phone, l.city, l.tier, l.status, l.rating,
       d.signup_at, l.commit_ts AS updated_at
FROM last l LEFT JOIN drivers d ON l.driver_id = d.driver_id
WHERE l.op <> 'D'
"""


def driver_states(drivers: DataFrame, changes: DataFrame) -> DataFrame:
    """Each driver's states in order: the snapshot row, then one state per
    distinct change time (the last change by lsn at that time)."""
    snap = drivers.select("driver_id", *HISTORY_TRACKED, F.col("updated_at").alias("ts"),
                          F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("lsn"),
                          F.lit(None).cast("string").alias("op"))
    chg = changes.select("driver_id", *HISTORY_TRACKED, F.col("commit_ts").alias("ts"),
                         F.lit(1).alias("src"), "lsn", "op")
    states = snap.unionByName(chg)
    # One state per (driver, time): changes sharing a commit time collapse to
    # the last by lsn; a change at the snapshot's own time supersedes it.
    return latest_per_key(states, ["driver_id", "ts"], ["src", "lsn"])


def driver_versions(drivers: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 2 versions of (city, tier, status) per driver."""
    states = driver_states(drivers, changes)
    return build_history(states, ["driver_id"], "ts", ["ts", "src", "lsn"],
                         list(HISTORY_TRACKED), closes=F.col("op") == "D")


def driver_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Type 2 history of each driver's city, tier and status, written as a
    table that each run replaces, and read back."""
    h = driver_versions(load_table(spark, data_dir, "drivers"),
                        load_table(spark, data_dir, "driver_changes"))
    h = h.select("driver_id", *HISTORY_TRACKED, "valid_from", "valid_to", "is_current")
    path = out_path or new_work_path(spark, "driver_history")
    h.write.mode("overwrite").parquet(path)
    return spark.read.schema(h.schema).parquet(path)


DRIVER_HISTORY_CTES = """
states AS (
  SELECT driver_id, city, tier, status, updated_at AS ts, 0 AS src, NULL::BIGINT AS lsn,
         NULL AS op FROM drivers
  UNION ALL
  SELECT driver_id, city, tier, status, commit_ts, 1, lsn, op FROM driver_changes),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id, ts ORDER BY src DESC, lsn DESC) AS rn
    FROM states) WHERE rn = 1),
marked AS (
  SELECT *, coalesce(op = 'D', false) AS is_close,
         lag(coalesce(op = 'D', false)) OVER w AS prev_close,
         lag(CASE WHEN coalesce(op = 'D', false) THEN NULL ELSE struct_pack(city, tier, status) END)
           OVER w AS prev_state
  FROM one WINDOW w AS (PARTITION BY driver_id ORDER BY ts, src, lsn)),
edges AS (
  SELECT *, NOT is_close AND (prev_close IS NULL OR prev_close
            OR prev_state IS DISTINCT FROM struct_pack(city, tier, status)) AS opens
  FROM marked),
b AS (
  SELECT *, lead(ts) OVER (PARTITION BY driver_id ORDER BY ts, src, lsn) AS valid_to
  FROM edges WHERE opens OR (is_close AND prev_close IS NOT NULL AND NOT prev_close)),
hist AS (
  SELECT driver_id, city, tier, status, ts AS valid_from, valid_to,
         valid_to IS NULL AS is_current FROM b WHERE opens)
"""

DRIVER_HISTORY_SQL = "WITH " + DRIVER_HISTORY_CTES + "SELECT * FROM hist"


def trips_with_driver_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's latest report with the driver version valid at request time."""
    versions = driver_versions(load_table(spark, data_dir, "drivers"),
                               load_table(spark, data_dir, "driver_changes"))
    versions = versions.select(
        "driver_id", "valid_from", "valid_to",
        F.col("city").alias("driver_city"), F.col("tier").alias("driver_tier"),
        F.col("status").alias("driver_status"), F.col("valid_from").alias("driver_valid_from"))
    trips = latest_reports(load_table(spark, data_dir, "trips"), ["driver_id", "requested_at"])
    trips = trips.select("trip_id", "driver_id", "requested_at")
    out = attach_as_of(trips, versions, ["driver_id"], "requested_at", "valid_from", "valid_to",
                       take=["driver_city", "driver_tier", "driver_status", "driver_valid_from"])
    return out.select("trip_id", "driver_id", "requested_at", "driver_city", "driver_tier",
                      "driver_status", "driver_valid_from")


TRIPS_WITH_DRIVER_VERSION_SQL = "WITH " + DRIVER_HISTORY_CTES + """,
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn
    FROM trips) WHERE rn = 1)
SELECT c.trip_id, c.driver_id, c.requested_at, h.city AS driver_city, h.tier AS driver_tier,
       h.status AS driver_status, h.valid_from AS driver_valid_from
FROM cur c LEFT JOIN hist h ON c.driver_id = h.driver_id AND h.valid_from <= c.requested_at
     AND (h.valid_to IS NULL OR c.requested_at < h.valid_to)
"""


def build_trip_fact(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Star-schema trip fact: clean trips with date key, zone keys and the
    driver version valid at request time, written partitioned by date_key."""
    versions = driver_versions(load_table(spark, data_dir, "drivers"),
                               load_table(spark, data_dir, "driver_changes"))
    versions = versions.select("driver_id", "valid_from", "valid_to",
                               F.col("valid_from").alias("driver_valid_from"),
                               F.col("tier").alias("driver_tier"))
    silver = clean_trips(spark, data_dir)
    facts = attach_as_of(silver, versions, ["driver_id"], "requested_at", "valid_from",
                         "valid_to", take=["driver_valid_from", "driver_tier"])
    duration = F.floor((F.unix_micros("dropoff_at") - F.unix_micros("pickup_at")) / 1_000_000)
    fact = facts.select(
        "trip_id", date_key("request_date").alias("date_key"), "pickup_zone", "dropoff_zone",
        "driver_id", "driver_valid_from", "driver_tier", "status", "fare", "tip", "distance_km",
        duration.cast("bigint").alias("duration_s"))
    from ..operators.writes import write_partitions
    path = out_path or new_work_path(spark, "trip_fact")
    write_partitions(fact, path, ["date_key"], replace_all=True)
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


BUILD_TRIP_FACT_SQL = _CURRENT_SQL + ", " + DRIVER_HISTORY_CTES + """
SELECT s.trip_id, CAST(strftime(s.request_date, '%Y%m%d') AS INTEGER) AS date_key,
       s.pickup_zone, s.dropoff_zone, s.driver_id, h.valid_from AS driver_valid_from,
       h.tier AS driver_tier, s.status, s.fare, s.tip, s.distance_km,
       CAST(floor((epoch_us(s.dropoff_at) - epoch_us(s.pickup_at)) / 1000000) AS BIGINT) AS duration_s
FROM silver s LEFT JOIN hist h ON s.driver_id = h.driver_id AND h.valid_from <= s.requested_at
     AND (h.valid_to IS NULL OR s.requested_at < h.valid_to)
"""


def mask_driver_pii(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Drivers with names, e-mails and phones replaced by keyed tokens.

    Values are normalized first (name: trimmed, inner white space collapsed,
    lower case; e-mail: trimmed, lower case; phone: digits only) so the same
    person gives the same token in every run with the same key.  The key comes
    from ``secret`` or the ``tessera.pii.key`` setting; without one, nothing is
    masked and the job fails.  Plans print the key as a row of hex digits, which
    the session is told to redact.
    """
    key = secret or spark.conf.get("tessera.pii.key", None)
    if not key:
        raise ValueError("no key: pass secret or set tessera.pii.key to a managed secret")
    spark.conf.set("spark.sql.redaction.string.regex", PADDED_KEY_TEXT)
    d = load_table(spark, data_dir, "drivers")
    name = null_if_empty(F.lower(collapse_spaces("full_name")))
    email = null_if_empty(F.lower(strip_spaces("email")))
    phone = null_if_empty(F.regexp_replace(F.col("phone"), r"[^0-9]", ""))
    return d.select("driver_id",
                    keyed_token(name, key, "name").alias("name_token"),
                    keyed_token(email, key, "email").alias("email_token"),
                    keyed_token(phone, key, "phone").alias("phone_token"),
                    "city", "tier", "status")

