"""Trip jobs: current reports, validation, the clean (silver) table and the
reports, metrics and dimensions built on it.

Raw ``trips`` holds one row per *report* of a trip; a later report of the
same trip_id supersedes earlier ones.  The current report per trip is a
grouped max (combined map-side, so heavy riders, drivers or zones cost
nothing extra).  ``zones`` is reference data with a fixed 240 rows at every
scale, so it is broadcast; everything that grows with the data is
aggregated before it meets a dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import date_key, fare_plus_tip, strip_spaces, utc_date
from ..operators.latest import latest_per_key
from ..operators.quality import (count_violations, exact_repeat_rows, profile_columns,
                                 repeated_key_rows)
from ..operators.summaries import rollup_totals, top_k_per_group
from ..operators.writes import read_partitioned, replace_dates, write_partitions
from .orders import profile_sql
from ..session import new_work_path
from ..sources.tables import load_table

TRIP_COLUMNS = ("trip_id", "rider_id", "driver_id", "vehicle_id", "pickup_zone",
                "dropoff_zone", "requested_at", "pickup_at", "dropoff_at", "distance_km",
                "fare", "tip", "payment_method", "status", "source", "received_at", "notes")

PAYMENT_METHODS = ("card", "cash", "pix", "wallet")  # the accepted payment method codes
MAX_DISTANCE_KM = 500  # longest plausible trip


def zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known zone ids (reference table of fixed size, safe to broadcast)."""
    return F.broadcast(load_table(spark, data_dir, "zones").select("zone_id").distinct())


def latest_reports(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each trip's latest report (greatest received_at).

    Pass ``columns`` to keep only those: the projection happens before the
    reduction, so the scan reads just them (a struct of the whole row would
    otherwise pull every column, notes included, through the shuffle).
    """
    if columns is not None:
        wanted = list(dict.fromkeys(["trip_id", "received_at", *columns]))
        trips = trips.select(*wanted)
    return latest_per_key(trips, ["trip_id"], ["received_at"])


def latest_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest report of each trip."""
    return latest_reports(load_table(spark, data_dir, "trips"))


LATEST_TRIP_REPORT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn
  FROM trips) WHERE rn = 1
"""


def _with_zone_flags(reports: DataFrame, zones: DataFrame) -> DataFrame:
    pz = zones.select(F.col("zone_id").alias("__pz"))
    dz = zones.select(F.col("zone_id").alias("__dz"))
    return (reports.join(pz, reports.pickup_zone == pz.__pz, "left")
                   .join(dz, reports.dropoff_zone == dz.__dz, "left"))


def validation_reasons() -> Column:
    """Sorted names of the rules a report breaks (empty when valid).

    Expects the zone match columns added by ``_with_zone_flags``.
    """
    completed = F.col("status") == "completed"
    missing = F.lit(False)
    for c in ("driver_id", "pickup_at", "dropoff_at", "distance_km", "fare"):
        missing = missing | F.col(c).isNull()
    rules = {
        "unknown_pickup_zone": F.col("__pz").isNull(),
        "unknown_dropoff_zone": F.col("dropoff_zone").isNotNull() & F.col("__dz").isNull(),
        "missing_completed_fields": F.coalesce(completed, F.lit(False)) & missing,
        "dropoff_before_pickup": F.col("pickup_at") > F.col("dropoff_at"),
        "distance_out_of_range": ~F.col("distance_km").between(0, MAX_DISTANCE_KM),
        "negative_fare": F.col("fare") < 0,
        "negative_tip": F.col("tip") < 0,
    }
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules.items())]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def validated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports with ``__reasons``: the validation rules each breaks."""
    current = latest_reports(load_table(spark, data_dir, "trips"),
                             [c for c in TRIP_COLUMNS if c != "notes"])
    return _with_zone_flags(current, zone_ids(spark, data_dir)).withColumn(
        "__reasons", validation_reasons())


def conform(reports: DataFrame) -> DataFrame:
    """Silver shape: every trips column but notes, payment_method trimmed and
    lower-cased, plus the UTC request date."""
    cols = [F.lower(strip_spaces(F.col(c))).alias(c) if c == "payment_method" else F.col(c)
            for c in TRIP_COLUMNS if c != "notes"]
    return reports.select(*cols, utc_date("requested_at").alias("request_date"))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid current report per trip, conformed (the silver rows)."""
    v = validated_reports(spark, data_dir)
    return conform(v.where(F.size("__reasons") == 0))


def silver_schema() -> T.StructType:
    return T.StructType([
        T.StructField("trip_id", T.LongType()), T.StructField("rider_id", T.LongType()),
        T.StructField("driver_id", T.LongType()), T.StructField("vehicle_id", T.LongType()),
        T.StructField("pickup_zone", T.LongType()), T.StructField("dropoff_zone", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("pickup_at", T.TimestampType()),
        T.StructField("dropoff_at", T.TimestampType()),
        T.StructField("distance_km", T.DoubleType()), T.StructField("fare", T.DoubleType()),
        T.StructField("tip", T.DoubleType()), T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("request_date", T.DateType())])


QUARANTINE_SCHEMA = "trip_id BIGINT, received_at TIMESTAMP, reasons ARRAY<STRING>, request_date DATE"


def dates_to_replace(reports: DataFrame, dates: Sequence[dt.date]) -> list[dt.date]:
    """These request dates and all others that trips have moved to or from, directly or
    through other trips.  Replacing only some of them would leave such a trip in two
    partitions or in none."""
    moved = (reports.groupBy("trip_id").agg(F.collect_set(utc_date("requested_at")).alias("dates"))
             .where(F.size("dates") > 1).select(F.array_sort("dates").alias("dates")).distinct())
    together = [set(r["dates"]) for r in moved.collect()]  # sets of days, not trips
    found, before = set(dates), None
    while found != before:
        before = set(found)
        found.update(*[days for days in together if days & before])
    return sorted(found)


def write_silver(spark: SparkSession, data_dir: str, out_path: str,
                 dates: Sequence[dt.date] | None = None) -> tuple[str, str]:
    """Write the clean table partitioned by request_date and the quarantine
    beside it.  The current reports are computed once and checkpointed to the
    shared folder, so both outputs come from one pass over the raw reports
    and a lost executor recomputes nothing upstream.

    Both tables are partitioned by request date.  With ``dates``, only the trips
    requested on these are recomputed, and these dates are replaced in both
    tables, those without rows included, along with the dates that corrected
    reports connect them with; otherwise both tables are replaced.
    Returns (silver_path, quarantine_path).
    """
    v = validated_reports(spark, data_dir)
    if dates is not None:
        dates = dates_to_replace(load_table(spark, data_dir, "trips"), dates)
        v = v.where(utc_date("requested_at").isin(*dates))
    v = v.checkpoint()
    silver_path, quarantine_path = f"{out_path}/silver", f"{out_path}/quarantine"
    invalid = v.where(F.size("__reasons") > 0).select(
        "trip_id", "received_at", F.col("__reasons").alias("reasons"),
        utc_date("requested_at").alias("request_date"))
    for rows, path in ((conform(v.where(F.size("__reasons") == 0)), silver_path), (invalid, quarantine_path)):
        if dates is None:
            write_partitions(rows, path, ["request_date"], replace_all=True)
        else:
            replace_dates(rows, path, "request_date", dates)
    return silver_path, quarantine_path


def load_trips_silver(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Clean raw trip reports into one valid current row per trip, written
    partitioned by request date (invalid ones go to the quarantine folder).
    ``dates`` limits a rerun to these request dates."""
    path = out_path or new_work_path(spark, "trips_silver")
    silver_path, _ = write_silver(spark, data_dir, path, dates)
    return read_partitioned(spark, silver_path, silver_schema())


_CURRENT_SQL = r"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn
    FROM trips) WHERE rn = 1),
flagged AS (
  SELECT cur.*,
    list_sort(list_filter([
      CASE WHEN pickup_zone NOT IN (SELECT zone_id FROM zones) OR pickup_zone IS NULL
           THEN 'unknown_pickup_zone' END,
      CASE WHEN dropoff_zone IS NOT NULL AND dropoff_zone NOT IN (SELECT zone_id FROM zones)
           THEN 'unknown_dropoff_zone' END,
      CASE WHEN status = 'completed' AND (driver_id IS NULL OR pickup_at IS NULL
           OR dropoff_at IS NULL OR distance_km IS NULL OR fare IS NULL)
           THEN 'missing_completed_fields' END,
      CASE WHEN pickup_at > dropoff_at THEN 'dropoff_before_pickup' END,
      CASE WHEN distance_km < 0 OR distance_km > 500 THEN 'distance_out_of_range' END,
      CASE WHEN fare < 0 THEN 'negative_fare' END,
      CASE WHEN tip < 0 THEN 'negative_tip' END], lambda x: x IS NOT NULL)) AS reasons
  FROM cur),
silver AS (
  SELECT trip_id, rider_id, driver_id, vehicle_id, pickup_zone, dropoff_zone, requested_at,
         pickup_at, dropoff_at, distance_km, fare, tip,
         lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS payment_method,
         status, source, received_at,
         CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_date
  FROM flagged WHERE len(reasons) = 0)
"""

LOAD_TRIPS_SILVER_SQL = _CURRENT_SQL + "SELECT * FROM silver"

TRIPS_QUARANTINE_SQL = _CURRENT_SQL + (
    "SELECT trip_id, received_at, reasons FROM flagged WHERE len(reasons) > 0")


def trips_quarantine(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Current trip reports failing validation, with every rule each breaks,
    as written beside the clean table by the silver load and read back."""
    path = out_path or new_work_path(spark, "trips_silver")
    _, quarantine_path = write_silver(spark, data_dir, path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).drop("request_date")


def check_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violation counts over the raw trips table (every row counts)."""
    trips = load_table(spark, data_dir, "trips")
    j = _with_zone_flags(trips, zone_ids(spark, data_dir))
    completed = F.col("status") == "completed"
    rules = {
        "null_driver_completed": completed & F.col("driver_id").isNull(),
        "null_fare_completed": completed & F.col("fare").isNull(),
        "negative_distance": F.col("distance_km") < 0,
        "distance_over_500": F.col("distance_km") > MAX_DISTANCE_KM,
        "dropoff_before_pickup": F.col("dropoff_at") < F.col("pickup_at"),
        "negative_fare": F.col("fare") < 0,
        "unknown_pickup_zone": F.col("__pz").isNull(),
        "unknown_dropoff_zone": F.col("dropoff_zone").isNotNull() & F.col("__dz").isNull(),
        "bad_payment_method": (F.col("payment_method").isNotNull()
                               & ~F.col("payment_method").isin(*PAYMENT_METHODS)),
        "received_before_request": F.col("received_at") < F.col("requested_at"),
    }
    extra = [exact_repeat_rows(trips, ["trip_id", "received_at"], "exact_repeat_rows"),
             repeated_key_rows(trips.select("trip_id"), ["trip_id"], "repeated_trip_id")]
    return count_violations(j, rules, extra=extra)


CHECK_TRIPS_SQL = """
WITH t AS (
  SELECT trips.*, pickup_zone IN (SELECT zone_id FROM zones) AS pz_known,
         dropoff_zone IN (SELECT zone_id FROM zones) AS dz_known FROM trips),
ids AS (SELECT trip_id, count(*) AS n FROM trips GROUP BY 1)
SELECT 'exact_repeat_rows' AS rule_name,
       (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))
       AS violations
UNION ALL SELECT 'repeated_trip_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM ids
UNION ALL SELECT 'null_driver_completed', count_if(status = 'completed' AND driver_id IS NULL) FROM t
UNION ALL SELECT 'null_fare_completed', count_if(status = 'completed' AND fare IS NULL) FROM t
UNION ALL SELECT 'negative_distance', count_if(distance_km < 0) FROM t
UNION ALL SELECT 'distance_over_500', count_if(distance_km > 500) FROM t
UNION ALL SELECT 'dropoff_before_pickup', count_if(dropoff_at < pickup_at) FROM t
UNION ALL SELECT 'negative_fare', count_if(fare < 0) FROM t
UNION ALL SELECT 'unknown_pickup_zone', count_if(NOT coalesce(pz_known, false)) FROM t
UNION ALL SELECT 'unknown_dropoff_zone',
  count_if(dropoff_zone IS NOT NULL AND NOT coalesce(dz_known, false)) FROM t
UNION ALL SELECT 'bad_payment_method',
  count_if(payment_method IS NOT NULL AND payment_method NOT IN ('card', 'cash', 'pix', 'wallet')) FROM t
UNION ALL SELECT 'received_before_request', count_if(received_at < requested_at) FROM t
"""


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, exact distinct count, min and max of every raw trips column."""
    return profile_columns(load_table(spark, data_dir, "trips"))


PROFILE_TRIPS_SQL = profile_sql("trips", [
    ("trip_id", "num"), ("rider_id", "num"), ("driver_id", "num"), ("vehicle_id", "num"),
    ("pickup_zone", "num"), ("dropoff_zone", "num"), ("requested_at", "instant"),
    ("pickup_at", "instant"), ("dropoff_at", "instant"), ("distance_km", "num"), ("fare", "num"),
    ("tip", "num"), ("payment_method", "text"), ("status", "text"), ("source", "text"),
    ("received_at", "instant"), ("notes", "text")])


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows from the first trip request date to the last receipt date.

    The span comes from a one-row aggregate over trips; the days are then
    generated from it (one row per day), never from the trips themselves.
    """
    trips = load_table(spark, data_dir, "trips")
    span = trips.agg(utc_date(F.min("requested_at")).alias("first_day"),
                     utc_date(F.max("received_at")).alias("last_day"))
    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("calendar_date"))
    d = F.col("calendar_date")
    dow = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.weekofyear(d).alias("iso_week"),
        dow.alias("day_of_week"), (dow >= 6).alias("is_weekend"))


DATE_DIMENSION_SQL = """
WITH span AS (
  SELECT CAST(min(requested_at) AT TIME ZONE 'UTC' AS DATE) AS a,
         CAST(max(received_at) AT TIME ZONE 'UTC' AS DATE) AS b FROM trips),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(weekofyear(d) AS INTEGER) AS iso_week, CAST(isodow(d) AS INTEGER) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM days
"""


def _completed_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(spark, data_dir).where(F.col("status") == "completed")


def top_pickup_zones_per_city(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` pickup zones with the most completed clean trips per city.

    Trips are counted per zone first (one row per zone after a map-side
    combined aggregate), and only those counts meet the zone table and the
    ranking window.
    """
    per_zone = (_completed_with_zone(spark, data_dir)
                .groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips")))
    zones = F.broadcast(load_table(spark, data_dir, "zones").select("zone_id", "zone_name", "city"))
    ranked = per_zone.join(zones, per_zone.pickup_zone == zones.zone_id)
    top = top_k_per_group(ranked, ["city"], [F.col("trips").desc(), F.col("zone_id").asc()], k)
    return top.select("city", F.col("rank").cast("int"), "zone_id", "zone_name", "trips")


TOP_PICKUP_ZONES_PER_CITY_SQL = _CURRENT_SQL + """,
per_zone AS (SELECT pickup_zone, count(*) AS trips FROM silver WHERE status = 'completed'
             GROUP BY 1),
ranked AS (
  SELECT z.city, z.zone_id, z.zone_name, p.trips,
         row_number() OVER (PARTITION BY z.city ORDER BY p.trips DESC, z.zone_id) AS rank
  FROM per_zone p JOIN zones z ON p.pickup_zone = z.zone_id)
SELECT city, CAST(rank AS INTEGER) AS rank, zone_id, zone_name, trips FROM ranked WHERE rank <= 5
"""


def zone_daily_metrics(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Requests, outcomes, revenue and mean wait per request date and pickup zone.

    The metrics are written partitioned by request_date and read back; a rerun
    replaces them all, dates that no longer have trips included.
    """
    metrics = zone_daily_metric_rows(spark, data_dir)
    path = out_path or new_work_path(spark, "zone_daily_metrics")
    write_partitions(metrics, path, ["request_date"], replace_all=True)
    return read_partitioned(spark, path, metrics.schema).select(*metrics.columns)


def zone_daily_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``zone_daily_metrics``, before they are written."""
    s = clean_trips(spark, data_dir)
    status = F.col("status")
    completed = status == "completed"
    m = s.groupBy("request_date", "pickup_zone").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(completed).alias("completed"),
        F.count_if(status.isin("cancelled_rider", "cancelled_driver")).alias("cancelled"),
        F.count_if(status == "no_show").alias("no_shows"),
        F.sum(F.when(completed, fare_plus_tip())).alias("__revenue"),
        # Mean of whole microseconds: integer sums are exact in any order, so
        # the mean does not depend on how rows were partitioned.
        (F.avg(F.unix_micros("pickup_at") - F.unix_micros("requested_at")) / F.lit(1e6))
        .alias("avg_wait_s"))
    zones = F.broadcast(load_table(spark, data_dir, "zones").select("zone_id", "city"))
    m = m.join(zones, m.pickup_zone == zones.zone_id, "left")
    return m.select(
        "request_date", "pickup_zone", "city", "requests", "completed", "cancelled", "no_shows",
        F.coalesce(F.col("__revenue"), F.lit(0)).cast("double").alias("revenue"), "avg_wait_s")


ZONE_DAILY_METRICS_SQL = _CURRENT_SQL + """
SELECT s.request_date, s.pickup_zone, any_value(z.city) AS city, count(*) AS requests,
       CAST(count_if(status = 'completed') AS BIGINT) AS completed,
       CAST(count_if(status IN ('cancelled_rider', 'cancelled_driver')) AS BIGINT) AS cancelled,
       CAST(count_if(status = 'no_show') AS BIGINT) AS no_shows,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN
            coalesce(CAST(fare AS DECIMAL(18, 2)), 0) + coalesce(CAST(tip AS DECIMAL(18, 2)), 0)
            END), 0) AS DOUBLE) AS revenue,
       avg(epoch_us(pickup_at) - epoch_us(requested_at)) / 1e6 AS avg_wait_s
FROM silver s LEFT JOIN zones z ON s.pickup_zone = z.zone_id
GROUP BY 1, 2
"""


def driver_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, completions, revenue, distance and active span per driver and day."""
    s = clean_trips(spark, data_dir).where(F.col("driver_id").isNotNull())
    completed = F.col("status") == "completed"
    dist = F.col("distance_km").cast(T.DecimalType(38, 18))
    m = s.groupBy("driver_id", "request_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(completed).alias("completed"),
        F.sum(F.when(completed, fare_plus_tip())).alias("__revenue"),
        F.sum(F.when(completed, dist)).alias("__distance"),
        F.min("requested_at").alias("first_request"),
        F.max("dropoff_at").alias("last_dropoff"))
    return m.select(
        "driver_id", "request_date", "trips", "completed",
        F.coalesce(F.col("__revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.col("__distance"), F.lit(0)).cast("double").alias("distance_km"),
        "first_request", "last_dropoff")


DRIVER_DAILY_ACTIVITY_SQL = _CURRENT_SQL + """
SELECT driver_id, request_date, count(*) AS trips,
       CAST(count_if(status = 'completed') AS BIGINT) AS completed,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN
            coalesce(CAST(fare AS DECIMAL(18, 2)), 0) + coalesce(CAST(tip AS DECIMAL(18, 2)), 0)
            END), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN CAST(distance_km AS DECIMAL(38, 18))
            END), 0) AS DOUBLE) AS distance_km,
       min(requested_at) AS first_request, max(dropoff_at) AS last_dropoff
FROM silver WHERE driver_id IS NOT NULL
GROUP BY 1, 2
"""


def zone_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-trip revenue subtotals down state > city > district > zone."""
    s = _completed_with_zone(spark, data_dir)
    zones = F.broadcast(load_table(spark, data_dir, "zones").select(
        "zone_id", "district", "city", "state"))
    j = s.join(zones, s.pickup_zone == zones.zone_id)
    out = rollup_totals(j, ["state", "city", "district", "zone_id"],
                        {"revenue": fare_plus_tip(),
                         "distance_km": F.col("distance_km").cast(T.DecimalType(38, 18))},
                        count_name="trips")
    return out.select("state", "city", "district", "zone_id", "level", "trips",
                      F.col("revenue").cast("double").alias("revenue"),
                      F.col("distance_km").cast("double").alias("distance_km"))


ZONE_REVENUE_ROLLUP_SQL = _CURRENT_SQL + """
SELECT z.state, z.city, z.district, z.zone_id,
       CAST(grouping(z.state, z.city, z.district, z.zone_id) AS INTEGER) AS level,
       count(*) AS trips,
       CAST(sum(coalesce(CAST(fare AS DECIMAL(18, 2)), 0) + coalesce(CAST(tip AS DECIMAL(18, 2)), 0))
            AS DOUBLE) AS revenue,
       CAST(sum(CAST(distance_km AS DECIMAL(38, 18))) AS DOUBLE) AS distance_km
FROM silver s JOIN zones z ON s.pickup_zone = z.zone_id
WHERE s.status = 'completed'
GROUP BY ROLLUP (z.state, z.city, z.district, z.zone_id)
"""


def orphan_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip key values pointing to no known zone or driver, with row counts.

    Each key column is counted per value first; only the distinct values
    meet the known-key sets in an anti join.
    """
    trips = load_table(spark, data_dir, "trips")
    zones = zone_ids(spark, data_dir).select(F.col("zone_id").alias("known"))
    drivers = (load_table(spark, data_dir, "drivers").select(F.col("driver_id").alias("known"))
               .unionByName(load_table(spark, data_dir, "driver_changes")
                            .where(F.col("op").isin("I", "U"))
                            .select(F.col("driver_id").alias("known")))
               .distinct())
    parts = []
    for column, known in (("pickup_zone", zones), ("dropoff_zone", zones), ("driver_id", drivers)):
        counts = (trips.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
        orphans = counts.join(known, counts.value == known.known, "left_anti")
        parts.append(orphans.select(F.lit(column).alias("column_name"), "value", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ORPHAN_TRIP_KEYS_SQL = """
WITH drv AS (SELECT driver_id FROM drivers UNION
             SELECT driver_id FROM driver_changes WHERE op IN ('I', 'U'))
SELECT 'pickup_zone' AS column_name, pickup_zone AS value, count(*) AS rows FROM trips
WHERE pickup_zone IS NOT NULL AND pickup_zone NOT IN (SELECT zone_id FROM zones) GROUP BY 2
UNION ALL
SELECT 'dropoff_zone', dropoff_zone, count(*) FROM trips
WHERE dropoff_zone IS NOT NULL AND dropoff_zone NOT IN (SELECT zone_id FROM zones) GROUP BY 2
UNION ALL
SELECT 'driver_id', driver_id, count(*) FROM trips
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drv) GROUP BY 2
"""


def write_trips_by_date(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        rerun_dates: int = 2) -> DataFrame:
    """Write raw trips partitioned by UTC request date, rewrite the last
    ``rerun_dates`` dates, and read the folder back.

    The rerun replaces only the partitions it contains; every raw row,
    repeats included, is stored exactly once.  The rerun dates come from a
    small aggregate (distinct dates), never from the trips themselves.
    """
    path = out_path or new_work_path(spark, "trips_by_date")
    trips = load_table(spark, data_dir, "trips").withColumn(
        "request_date", utc_date("requested_at"))
    write_partitions(trips, path, ["request_date"])
    last = (trips.select("request_date").where(F.col("request_date").isNotNull()).distinct()
            .orderBy(F.col("request_date").desc()).limit(rerun_dates))
    rerun = trips.join(F.broadcast(last), "request_date", "left_semi")
    write_partitions(rerun, path, ["request_date"])
    schema = T.StructType(trips.schema.fields)
    return read_partitioned(spark, path, schema).select(*TRIP_COLUMNS, "request_date")


WRITE_TRIPS_BY_DATE_SQL = """
SELECT *, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_date FROM trips
"""



# trip_id carries its creation time in its high bits: one partition of the
# incremental target per 2**48 ids holds about 18 hours of new trips.  Any
# function of trip_id is correct here; this one keeps late re-reports from
# touching more than a few partitions.
TRIP_ID_PARTITION_SHIFT = 48


def incremental_trips_load(spark: SparkSession, data_dir: str, out_path: str | None = None,
                           max_batches: int | None = None) -> DataFrame:
    """Load trip reports in UTC-day batches of received_at with a saved mark.

    The target keeps, per trip_id, the report with the greatest received_at
    loaded so far.  It is partitioned by a function of trip_id, so a batch
    rewrites only the partitions its reports fall in.  Each committed batch
    saves its mark; a rerun starts after it, so stopping and restarting
    anywhere neither skips nor doubles rows (see
    ``tessera.operators.incremental``).
    """
    from ..operators.incremental import run_incremental_partitioned
    trips = load_table(spark, data_dir, "trips").select(*TRIP_COLUMNS)
    path = out_path or new_work_path(spark, "trips_incremental")
    return run_incremental_partitioned(
        spark, source=trips, arrival="received_at", target_path=path,
        partition=F.shiftright(F.col("trip_id"), TRIP_ID_PARTITION_SHIFT),
        merge=lambda current, batch: latest_reports(current.unionByName(batch)),
        max_batches=max_batches)


INCREMENTAL_TRIPS_LOAD_SQL = LATEST_TRIP_REPORT_SQL


def _week_start(d) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", d).cast("date")


def driver_weekly_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the platform owes each driver per ISO week of request date.

    From clean completed trips with a driver: completed trips, fares and
    tips in exact cents, the part paid in cash (already in the driver's
    hands) and the payout due for everything else.
    """
    s = clean_trips(spark, data_dir).where(
        (F.col("status") == "completed") & F.col("driver_id").isNotNull())
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    fare = F.coalesce(F.col("fare").cast(T.DecimalType(18, 2)), zero)
    tip = F.coalesce(F.col("tip").cast(T.DecimalType(18, 2)), zero)
    cash = F.when(F.col("payment_method") == "cash", fare + tip).otherwise(zero)
    w = s.groupBy("driver_id", _week_start("request_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("completed"), F.sum(fare).alias("__fares"),
        F.sum(tip).alias("__tips"), F.sum(cash).alias("__cash"))
    return w.select(
        "driver_id", "week_start", "completed",
        F.col("__fares").cast("double").alias("fares"), F.col("__tips").cast("double").alias("tips"),
        F.col("__cash").cast("double").alias("cash_collected"),
        (F.col("__fares") + F.col("__tips") - F.col("__cash")).cast("double").alias("payout_due"))


DRIVER_WEEKLY_PAYOUTS_SQL = _CURRENT_SQL + """
, c AS (
  SELECT driver_id, CAST(date_trunc('week', request_date) AS DATE) AS week_start,
         coalesce(CAST(fare AS DECIMAL(18, 2)), 0) AS f, coalesce(CAST(tip AS DECIMAL(18, 2)), 0) AS t,
         payment_method = 'cash' AS is_cash
  FROM silver WHERE status = 'completed' AND driver_id IS NOT NULL)
SELECT driver_id, week_start, count(*) AS completed, CAST(sum(f) AS DOUBLE) AS fares,
       CAST(sum(t) AS DOUBLE) AS tips,
       CAST(sum(CASE WHEN is_cash THEN f + t ELSE 0 END) AS DOUBLE) AS cash_collected,
       CAST(sum(f + t) - sum(CASE WHEN is_cash THEN f + t ELSE 0 END) AS DOUBLE) AS payout_due
FROM c GROUP BY 1, 2
"""


def rider_weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider retention by cohort week.

    A rider's cohort is the ISO week of their first completed clean trip.
    One row per (cohort week, week offset) with riders active in that later
    week (at least one completed clean trip), the cohort's size and the
    share retained.  Rider activity is reduced to one row per (rider, week)
    by a grouped aggregate before anything is joined, so heavy riders cost
    one row per week.
    """
    s = clean_trips(spark, data_dir).where(F.col("status") == "completed")
    active = s.groupBy("rider_id", _week_start("request_date").alias("week")).agg(F.lit(1).alias("_a"))
    first = active.groupBy("rider_id").agg(F.min("week").alias("cohort_week"))
    j = active.join(first, "rider_id")
    offsets = j.select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                       .alias("week_offset"), "rider_id")
    counts = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("riders"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_week")
    return out.select("cohort_week", "week_offset", "riders", "cohort_size",
                      (F.col("riders") / F.col("cohort_size")).alias("retention"))


RIDER_WEEKLY_COHORTS_SQL = _CURRENT_SQL + """
, a AS (SELECT DISTINCT rider_id, CAST(date_trunc('week', request_date) AS DATE) AS week
        FROM silver WHERE status = 'completed'),
f AS (SELECT rider_id, min(week) AS cohort_week FROM a GROUP BY 1),
o AS (SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, a.rider_id
      FROM a JOIN f USING (rider_id)),
c AS (SELECT cohort_week, week_offset, count(*) AS riders FROM o GROUP BY 1, 2),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT c.cohort_week, c.week_offset, c.riders, z.cohort_size,
       c.riders / z.cohort_size AS retention
FROM c JOIN z USING (cohort_week)
"""
