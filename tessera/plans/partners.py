"""Partner feed jobs: typed ingestion of the landing files, the reconciliation of
partner-reported trips against the platform's trips, the search for trips that
reports fail to name, and the fields that each feed carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.latest import first_per_key
from ..operators.writes import read_partitioned, write_partitions, written
from ..session import new_work_path
from ..sources.landing import is_json_object, parse_json_records, with_json_value
from ..sources.tables import load_table
from .trips import latest_reports

FEED_COLUMNS = ("file_name", "line_no", "ref", "trip_id", "partner", "pickup_zone",
                "dropoff_zone", "start_ts", "end_ts", "km", "amount", "currency", "pay",
                "is_malformed", "error")

# Fields of a partner trip record by JSON type.
FEED_STRINGS = ("ref", "partner", "currency", "pay")
FEED_INTEGERS = ("trip_id", "pickup_zone", "dropoff_zone")
FEED_NUMBERS = ("km", "amount")
FEED_INSTANTS = {"start": "start_ts", "end": "end_ts"}

AMOUNT_TOLERANCE = 0.005  # half a cent


def parse_partner_lines(lines: DataFrame) -> DataFrame:
    """Typed partner trip reports, one row per landing line (see FEED_COLUMNS)."""
    parsed = parse_json_records(lines, "line", FEED_STRINGS, FEED_INTEGERS, FEED_NUMBERS,
                                FEED_INSTANTS)
    return parsed.select(*FEED_COLUMNS, "line")


_LANDING = r"partner=([^/]+)/dt=([^/]+)/"
_GOOD = [c for c in FEED_COLUMNS if c not in ("is_malformed", "error")]
_FOLDERS = ["landing_partner", "landing_date"]


def write_feed(parsed: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Good lines to ``<out>/good`` as a typed table, malformed lines to
    ``<out>/quarantine`` with file, line number, raw text and reason; returns both,
    read back.

    Both tables are replaced as a whole, so a landing file that was sent again, or
    corrected, leaves nothing behind.  They are partitioned by the landing
    folder's partner and date.
    """
    # The parse is computed once for both outputs.  Persisting also keeps the
    # optimizer from pushing the good/bad filters into the parse, which would
    # copy the error test into every typed column.
    parsed = parsed.withColumns({c: F.regexp_extract("file_name", _LANDING, i + 1)
                                 for i, c in enumerate(_FOLDERS)}).persist()
    spark = parsed.sparkSession
    try:
        outputs = []
        for name, rows in (("good", parsed.where(~F.col("is_malformed")).select(*_GOOD, *_FOLDERS)),
                           ("quarantine", parsed.where("is_malformed").select(
                               "file_name", "line_no", "line", "error", *_FOLDERS))):
            write_partitions(rows, f"{out_path}/{name}", _FOLDERS, replace_all=True)
            outputs.append(read_partitioned(spark, f"{out_path}/{name}", rows.schema).drop(*_FOLDERS))
    finally:
        parsed.unpersist()
    return outputs[0], outputs[1]


def ingest_partner_feed(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the partner landing lines, write good and quarantined rows, and
    return every line read back: typed columns for good lines, the reason
    for malformed ones."""
    parsed = parse_partner_lines(load_table(spark, data_dir, "partner_feed"))
    good, bad = write_feed(parsed, out_path or new_work_path(spark, "partner_feed"))
    good = good.withColumns({"is_malformed": F.lit(False), "error": F.lit(None).cast("string")})
    bad = bad.withColumn("is_malformed", F.lit(True))
    return good.unionByName(bad.drop("line"), allowMissingColumns=True).select(*FEED_COLUMNS)


def partner_reconciliation(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Match partner-reported trips with the platform's completed partner trips.

    Feed side: the good rows of the ingested feed (the landing lines are
    ingested into ``out_path`` first and the typed table is read back), the
    first per trip_id by (file, line).  Platform side: latest reports with
    source 'partner' and status 'completed'.  One row per trip_id on either
    side with the result 'matched', 'amount_mismatch', 'missing_in_trips' or
    'missing_in_feed'.
    """
    path = out_path or new_work_path(spark, "partner_feed")
    good, _ = write_feed(parse_partner_lines(load_table(spark, data_dir, "partner_feed")), path)
    feed = good.select("trip_id", "file_name", "line_no", "amount")
    feed = first_per_key(feed, ["trip_id"], ["file_name", "line_no"])
    feed = feed.select("trip_id", F.col("amount").alias("feed_amount"),
                       F.lit(True).alias("in_feed"))
    trips = latest_reports(load_table(spark, data_dir, "trips"), ["source", "status", "fare"])
    trips = trips.where((F.col("source") == "partner") & (F.col("status") == "completed"))
    trips = trips.select("trip_id", F.col("fare").alias("trip_fare"), F.lit(True).alias("in_trips"))
    j = feed.join(trips, "trip_id", "full_outer")
    in_feed = F.coalesce(F.col("in_feed"), F.lit(False))
    in_trips = F.coalesce(F.col("in_trips"), F.lit(False))
    close = F.abs(F.col("feed_amount") - F.col("trip_fare")) < AMOUNT_TOLERANCE
    result = (F.when(~in_trips, F.lit("missing_in_trips"))
              .when(~in_feed, F.lit("missing_in_feed"))
              .when(F.coalesce(close, F.lit(False)), F.lit("matched"))
              .otherwise(F.lit("amount_mismatch")))
    return j.select("trip_id", in_feed.alias("in_feed"), in_trips.alias("in_trips"),
                    "feed_amount", "trip_fare", result.alias("result"))


_FEED_CTES = r"""
c AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s
  FROM partner_feed),
t AS (
  SELECT *, coalesce(json_valid(s), false) AND s LIKE '{%}' AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT' AS is_obj
  FROM c),
k AS (
  SELECT *,
    json_type(j, '$.ref') AS t_ref,
    json_type(j, '$.partner') AS t_partner,
    json_type(j, '$.currency') AS t_currency,
    json_type(j, '$.pay') AS t_pay,
    json_type(j, '$.trip_id') AS t_trip_id,
    json_type(j, '$.pickup_zone') AS t_pickup_zone,
    json_type(j, '$.dropoff_zone') AS t_dropoff_zone,
    json_type(j, '$.km') AS t_km,
    json_type(j, '$.amount') AS t_amount,
    json_type(j, '$.start') AS t_start,
    json_type(j, '$.end') AS t_end,
    j ->> 'start' AS v_start,
    j ->> 'end' AS v_end
  FROM (SELECT *, CASE WHEN is_obj THEN s END AS j FROM t)),
e AS (
  SELECT *, CASE
    WHEN s = '' THEN 'empty'
    WHEN NOT is_obj THEN 'not_json'
    WHEN coalesce(t_ref, 'NULL') = 'NULL' OR coalesce(t_partner, 'NULL') = 'NULL'
      OR coalesce(t_currency, 'NULL') = 'NULL' OR coalesce(t_pay, 'NULL') = 'NULL'
      OR coalesce(t_trip_id, 'NULL') = 'NULL' OR coalesce(t_pickup_zone, 'NULL') = 'NULL'
      OR coalesce(t_dropoff_zone, 'NULL') = 'NULL' OR coalesce(t_km, 'NULL') = 'NULL'
      OR coalesce(t_amount, 'NULL') = 'NULL' OR coalesce(t_start, 'NULL') = 'NULL'
      OR coalesce(t_end, 'NULL') = 'NULL' THEN 'missing_field'
    WHEN t_ref <> 'VARCHAR' OR t_partner <> 'VARCHAR' OR t_currency <> 'VARCHAR'
      OR t_pay <> 'VARCHAR' OR t_trip_id NOT IN ('BIGINT', 'UBIGINT')
      OR t_pickup_zone NOT IN ('BIGINT', 'UBIGINT') OR t_dropoff_zone NOT IN ('BIGINT', 'UBIGINT')
      OR t_km NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR t_amount NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR t_start <> 'VARCHAR' OR t_end <> 'VARCHAR'
      OR NOT regexp_matches(v_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
      OR NOT regexp_matches(v_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
      OR TRY_CAST(v_start AS TIMESTAMPTZ) IS NULL OR TRY_CAST(v_end AS TIMESTAMPTZ) IS NULL
      THEN 'bad_type' END AS error
  FROM k),
parsed AS (
SELECT file_name, line_no,
       CASE WHEN error IS NULL THEN j ->> 'ref' END AS ref,
       CASE WHEN error IS NULL THEN CAST(j ->> 'trip_id' AS BIGINT) END AS trip_id,
       CASE WHEN error IS NULL THEN j ->> 'partner' END AS partner,
       CASE WHEN error IS NULL THEN CAST(j ->> 'pickup_zone' AS BIGINT) END AS pickup_zone,
       CASE WHEN error IS NULL THEN CAST(j ->> 'dropoff_zone' AS BIGINT) END AS dropoff_zone,
       CASE WHEN error IS NULL THEN CAST(v_start AS TIMESTAMPTZ) END AS start_ts,
       CASE WHEN error IS NULL THEN CAST(v_end AS TIMESTAMPTZ) END AS end_ts,
       CASE WHEN error IS NULL THEN CAST(j ->> 'km' AS DOUBLE) END AS km,
       CASE WHEN error IS NULL THEN CAST(j ->> 'amount' AS DOUBLE) END AS amount,
       CASE WHEN error IS NULL THEN j ->> 'currency' END AS currency,
       CASE WHEN error IS NULL THEN j ->> 'pay' END AS pay,
       error IS NOT NULL AS is_malformed, error
FROM e)
"""

INGEST_PARTNER_FEED_SQL = "WITH " + _FEED_CTES + "SELECT * FROM parsed"

PARTNER_RECONCILIATION_SQL = "WITH " + _FEED_CTES + """,
feed AS (
  SELECT trip_id, arg_min(amount, (file_name, line_no)) AS feed_amount
  FROM parsed WHERE NOT is_malformed GROUP BY trip_id),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn
    FROM trips) WHERE rn = 1),
plat AS (SELECT trip_id, fare AS trip_fare FROM cur
         WHERE source = 'partner' AND status = 'completed')
SELECT coalesce(f.trip_id, p.trip_id) AS trip_id, f.trip_id IS NOT NULL AS in_feed,
       p.trip_id IS NOT NULL AS in_trips, f.feed_amount, p.trip_fare,
       CASE WHEN p.trip_id IS NULL THEN 'missing_in_trips'
            WHEN f.trip_id IS NULL THEN 'missing_in_feed'
            WHEN abs(f.feed_amount - p.trip_fare) < 0.005 THEN 'matched'
            ELSE 'amount_mismatch' END AS result
FROM feed f FULL OUTER JOIN plat p ON f.trip_id = p.trip_id
"""


def feed_fields(lines: DataFrame) -> DataFrame:
    """Which top-level fields the JSON objects of each partner's lines hold, by type.

    ``lines`` has file_name and line; lines that are no JSON object are left out.  Each
    line is parsed once, and counted under its fields and once for itself.  Numbers are
    told apart as written, 12 from 12.0, up to 18 digits; among longer ones those without
    a fraction count as integers, and beyond 38 digits all count as decimals.
    """
    json_type = lambda t: (
        F.when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
        .when(t.startswith("OBJECT<"), "object").when(t.startswith("ARRAY<"), "array")
        .when(t.rlike(r"INT$|^DECIMAL\((19|[23]\d),0\)$"), "integer").otherwise("decimal"))
    found = lambda pattern: F.when(F.col("file_name").rlike(pattern), F.regexp_extract("file_name", pattern, 1))
    fields = F.transform(F.map_entries(F.col("__v").cast("map<string,variant>")), lambda e: F.struct(
        e["key"].alias("field"), F.schema_of_variant(e["value"]).alias("type")))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("").alias("type")))
    counts = (with_json_value(lines, "line").where(is_json_object())
              .select(found("partner=([^/]*)/").alias("partner"),
                      found(r"dt=(\d{4}-\d{2}-\d{2})").try_cast("date").alias("date"),
                      F.explode(F.concat(itself, fields)).alias("held"))
              .groupBy("partner", "held.field", json_type(F.col("held.type")).alias("json_type"))
              .agg(F.count("*").alias("lines"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    all_lines = F.max(F.when(F.col("field").isNull(), F.col("lines"))).over(Window.partitionBy("partner"))
    return (counts.withColumn("share", F.col("lines") / all_lines).where("field IS NOT NULL")
            .select("partner", "field", "json_type", "lines", "share", "first_date", "last_date"))


def partner_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of each partner's feed with their types, how often they come and since
    when, so that a silent change of format shows."""
    return feed_fields(load_table(spark, data_dir, "partner_feed"))


PARTNER_FEED_DRIFT_SQL = "WITH " + _FEED_CTES + r""",
objects AS (
  SELECT s, nullif(regexp_extract(file_name, 'partner=([^/]*)/', 1), '') AS partner,
         TRY_CAST(nullif(regexp_extract(file_name, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS date
  FROM k WHERE is_obj),
totals AS (SELECT partner, count(*) AS n FROM objects GROUP BY 1),
fields AS (
  SELECT partner, date, e.key AS field, CASE
    WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer'
    WHEN e.type = 'DOUBLE' THEN 'decimal' ELSE lower(e.type) END AS json_type
  FROM objects, json_each(s) e)
SELECT f.partner, field, json_type, count(*) AS lines, count(*) / any_value(n) AS share,
       min(date) AS first_date, max(date) AS last_date
FROM fields f JOIN totals t ON f.partner IS NOT DISTINCT FROM t.partner GROUP BY 1, 2, 3
"""

MATCH_SECONDS = 60  # by which a partner's times and the platform's may differ


def fitting_trips(reports: DataFrame, trips: DataFrame) -> DataFrame:
    """(ref, trip_id) of all trips with a report's zones and about its times.

    Both sides meet by zones and minute of pickup, a report in three neighbouring
    minutes, so only trips that nearly fit are compared.
    """
    minute = lambda ts: F.floor(F.unix_seconds(ts) / MATCH_SECONDS)
    near = lambda a, b: F.abs(F.unix_micros(a) - F.unix_micros(b)) <= MATCH_SECONDS * 1_000_000
    reports = reports.select("ref", "pickup_zone", "dropoff_zone", "start_ts", "end_ts", F.explode(
        F.array(*[minute("start_ts") + i for i in (-1, 0, 1)])).alias("minute"))
    trips = trips.select("trip_id", "pickup_zone", "dropoff_zone", "pickup_at", "dropoff_at",
                         minute("pickup_at").alias("minute"))
    return (reports.join(trips, ["pickup_zone", "dropoff_zone", "minute"])
            .where(near("start_ts", "pickup_at") & near("end_ts", "dropoff_at")).select("ref", "trip_id"))


def recover_partner_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The platform trip behind each partner report that names none, or an unknown one.

    A report may be sent in several lines with the same ref; its first line counts.
    Only completed partner trips that no report names are considered.  A trip is
    given if it alone fits the report and fits no other lost report.
    """
    parsed = parse_json_records(
        load_table(spark, data_dir, "partner_feed"), "line", FEED_STRINGS,
        [c for c in FEED_INTEGERS if c != "trip_id"], FEED_NUMBERS, FEED_INSTANTS, optional_integers=["trip_id"])
    lines = written(spark, parsed.select(
        "ref", "file_name", "line_no", "trip_id", "pickup_zone", "dropoff_zone", "start_ts", "end_ts", "is_malformed"),
        "partner_lines").where("NOT is_malformed").drop("is_malformed")
    trips = load_table(spark, data_dir, "trips")
    named = lines.select("ref", "trip_id").where("trip_id IS NOT NULL").distinct()
    settled = named.join(trips.select("trip_id"), "trip_id", "left_semi")
    lost = written(spark, first_per_key(lines, ["ref"], ["file_name", "line_no"])
                   .join(settled, "ref", "left_anti"), "lost_reports")

    candidates = (latest_reports(trips, ["source", "status", "pickup_zone", "dropoff_zone", "pickup_at", "dropoff_at"])
                  .where("source = 'partner' AND status = 'completed'").join(named, "trip_id", "left_anti"))
    fits = written(spark, fitting_trips(lost, candidates), "fitting_trips")
    claims = fits.groupBy("trip_id").agg(F.count("*").alias("claims"))
    found = fits.join(claims, "trip_id").groupBy("ref").agg(
        F.count("*").alias("fitting_trips"), F.max("trip_id").alias("only"), F.max("claims").alias("claims"))
    return lost.join(found, "ref", "left").select(
        "ref", "file_name", "line_no", F.col("trip_id").alias("reported_trip_id"),
        F.coalesce("fitting_trips", F.lit(0)).alias("fitting_trips"),
        F.when((F.col("fitting_trips") == 1) & (F.col("claims") == 1), F.col("only")).alias("trip_id"))


# The lines are judged with a valid trip_id put in, and joined with their own.
RECOVER_PARTNER_TRIPS_SQL = r"""
WITH stripped AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s
  FROM main.partner_feed),
own AS (
  SELECT *, coalesce(json_valid(s), false) AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT' AS ok
  FROM stripped),
partner_feed AS (
  SELECT file_name, line_no,
         CASE WHEN ok THEN CAST(json_merge_patch(CASE WHEN ok THEN s END, '{"trip_id":1}') AS VARCHAR) ELSE line END AS line
  FROM own),
""" + _FEED_CTES + """,
lines AS (
  SELECT p.* EXCLUDE (trip_id), CASE WHEN json_type(s, '$.trip_id') IN ('BIGINT', 'UBIGINT')
                                     THEN TRY_CAST(s ->> 'trip_id' AS BIGINT) END AS named
  FROM parsed p JOIN (SELECT DISTINCT file_name, line_no, s FROM own WHERE ok) USING (file_name, line_no)
  WHERE NOT is_malformed),
lost AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY file_name, line_no) AS rn FROM lines)
  WHERE rn = 1 AND ref NOT IN (SELECT ref FROM lines WHERE named IN (SELECT trip_id FROM trips))),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn FROM trips)
  WHERE rn = 1 AND source = 'partner' AND status = 'completed'
    AND trip_id NOT IN (SELECT named FROM lines WHERE named IS NOT NULL)),
fits AS (
  SELECT ref, c.trip_id, count(*) OVER (PARTITION BY ref) AS fitting, count(*) OVER (PARTITION BY c.trip_id) AS claims
  FROM lost l JOIN cur c ON l.pickup_zone = c.pickup_zone AND l.dropoff_zone = c.dropoff_zone
    AND abs(epoch_us(pickup_at) - epoch_us(start_ts)) <= 60000000
    AND abs(epoch_us(dropoff_at) - epoch_us(end_ts)) <= 60000000)
SELECT ref, file_name, line_no, any_value(named) AS reported_trip_id, count(f.trip_id) AS fitting_trips,
       any_value(f.trip_id) FILTER (fitting = 1 AND claims = 1) AS trip_id
FROM lost LEFT JOIN fits f USING (ref) GROUP BY 1, 2, 3
"""
