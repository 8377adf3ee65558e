"""Fleet register jobs over the daily full exports (``vehicle_exports``).

Each export lists every vehicle once (exact repeats aside), so comparing two
exports is a snapshot diff and the sequence of exports is a type 2 history
built from which vehicles appear in which export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.changes import diff_snapshots
from ..sources.tables import load_table

COMPARED = ("plate", "driver_id", "model", "model_year", "seats", "status", "inspected_on")
TRACKED = ("plate", "driver_id", "status")


def diff_vehicle_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles inserted, deleted or updated between the first and last export,
    naming the changed columns."""
    exports = load_table(spark, data_dir, "vehicle_exports")
    # two dates, so that each export's date is a filter of its scan
    dates = exports.agg(F.min("export_date"), F.max("export_date")).first()
    first, last = (exports.where(F.col("export_date") == F.lit(d)).dropDuplicates() for d in dates)
    d = diff_snapshots(first, last, ["vehicle_id"], compare=list(COMPARED))
    return d.select("vehicle_id", "change", "changed_columns")


DIFF_VEHICLE_EXPORTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM vehicle_exports
           WHERE export_date = (SELECT min(export_date) FROM vehicle_exports)),
n AS (SELECT DISTINCT * FROM vehicle_exports
      WHERE export_date = (SELECT max(export_date) FROM vehicle_exports)),
j AS (SELECT coalesce(o.vehicle_id, n.vehicle_id) AS vehicle_id,
             o.vehicle_id IS NOT NULL AS in_old, n.vehicle_id IS NOT NULL AS in_new,
             list_filter([
               CASE WHEN o.driver_id IS DISTINCT FROM n.driver_id THEN 'driver_id' END,
               CASE WHEN o.inspected_on IS DISTINCT FROM n.inspected_on THEN 'inspected_on' END,
               CASE WHEN o.model IS DISTINCT FROM n.model THEN 'model' END,
               CASE WHEN o.model_year IS DISTINCT FROM n.model_year THEN 'model_year' END,
               CASE WHEN o.plate IS DISTINCT FROM n.plate THEN 'plate' END,
               CASE WHEN o.seats IS DISTINCT FROM n.seats THEN 'seats' END,
               CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END],
               lambda x: x IS NOT NULL) AS diff
      FROM o FULL OUTER JOIN n ON o.vehicle_id = n.vehicle_id)
SELECT vehicle_id,
       CASE WHEN NOT in_new THEN 'deleted' WHEN NOT in_old THEN 'inserted' ELSE 'updated' END
         AS change,
       CASE WHEN in_old AND in_new THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT (in_old AND in_new) OR len(diff) > 0
"""


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of each vehicle's (plate, driver_id, status) across the
    sequence of full exports.

    A version is a maximal run of consecutive exports listing the vehicle
    with the same values.  Export dates are numbered once (a small window
    over the distinct dates), so "consecutive" is a step of one in that
    number; a version ends at the next export where the vehicle is missing
    or differs.
    """
    exports = load_table(spark, data_dir, "vehicle_exports")
    dates = exports.select("export_date").distinct()
    numbered = dates.withColumn("seq", F.row_number().over(Window.orderBy("export_date")))
    # One row per export date: the numbering is as small as the export count.
    numbered = numbered.withColumn("next_date", F.lead("export_date").over(Window.orderBy("seq")))
    rows = (exports.select("vehicle_id", "export_date", *TRACKED).dropDuplicates()
            .join(F.broadcast(numbered), "export_date"))
    w = Window.partitionBy("vehicle_id").orderBy("seq")
    state = F.struct(*[F.col(c) for c in TRACKED])
    rows = (rows.withColumn("__prev_seq", F.lag("seq").over(w))
                .withColumn("__prev_state", F.lag(state).over(w)))
    opens = (F.col("__prev_seq").isNull() | (F.col("__prev_seq") != F.col("seq") - 1)
             | ~F.col("__prev_state").eqNullSafe(state))
    rows = rows.withColumn("__opens", opens)
    # The run ends after the last export of its run; its end is the next
    # export date after that one (null if it reaches the last export).
    rows = rows.withColumn("__run", F.sum(F.col("__opens").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = rows.groupBy("vehicle_id", "__run").agg(
        F.min_by(state, F.col("seq")).alias("__s"),
        F.min("export_date").alias("valid_from"),
        F.max_by(F.col("next_date"), F.col("seq")).alias("valid_to"))
    return runs.select("vehicle_id", *[F.col(f"__s.{c}").alias(c) for c in TRACKED],
                       "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


VEHICLE_HISTORY_SQL = """
WITH d AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS seq,
                  lead(export_date) OVER (ORDER BY export_date) AS next_date
           FROM (SELECT DISTINCT export_date FROM vehicle_exports)),
r AS (SELECT DISTINCT vehicle_id, export_date, plate, driver_id, status FROM vehicle_exports),
x AS (SELECT r.*, d.seq, d.next_date,
             lag(d.seq) OVER w AS prev_seq,
             lag(struct_pack(plate, driver_id, status)) OVER w AS prev_state
      FROM r JOIN d USING (export_date)
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY d.seq)),
y AS (SELECT *, sum(CASE WHEN prev_seq IS NULL OR prev_seq <> seq - 1
                         OR prev_state IS DISTINCT FROM struct_pack(plate, driver_id, status)
                    THEN 1 ELSE 0 END) OVER (PARTITION BY vehicle_id ORDER BY seq) AS run
      FROM x)
SELECT vehicle_id, arg_min_null(plate, seq) AS plate, arg_min_null(driver_id, seq) AS driver_id,
       arg_min_null(status, seq) AS status, min(export_date) AS valid_from,
       arg_max_null(next_date, seq) AS valid_to, arg_max_null(next_date, seq) IS NULL AS is_current
FROM y GROUP BY vehicle_id, run
"""


def normalized_plate(plate) -> F.Column:
    """A plate in upper case with everything but letters and digits removed."""
    return F.upper(F.regexp_replace(plate, "[^A-Za-z0-9]", ""))


def vehicle_plate_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose plate is written in more than one way across exports.

    Plates that differ only in case or separators (``ABC-1234`` and
    ``abc1234``) normalize to the same text; one row per (vehicle,
    normalized plate) with more than one raw spelling: the sorted spellings
    and the first and last export listing the vehicle with that plate.  The
    spellings of one vehicle are few, so collecting them per group is
    bounded.
    """
    ex = load_table(spark, data_dir, "vehicle_exports").where(F.col("plate").isNotNull())
    g = ex.groupBy("vehicle_id", normalized_plate(F.col("plate")).alias("normalized_plate")).agg(
        F.array_sort(F.collect_set("plate")).alias("variants"),
        F.min("export_date").alias("first_seen"), F.max("export_date").alias("last_seen"))
    return g.where(F.size("variants") > 1)


VEHICLE_PLATE_VARIANTS_SQL = """
WITH p AS (SELECT vehicle_id, plate, export_date,
                  upper(regexp_replace(plate, '[^A-Za-z0-9]', '', 'g')) AS normalized_plate
           FROM vehicle_exports WHERE plate IS NOT NULL)
SELECT vehicle_id, normalized_plate, list_sort(list_distinct(list(plate))) AS variants,
       min(export_date) AS first_seen, max(export_date) AS last_seen
FROM p GROUP BY vehicle_id, normalized_plate
HAVING count(DISTINCT plate) > 1
"""


def vehicle_plate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates that several vehicles hold in the same export, over the platform's
    and the partners' registers together.

    Exports of one date are one export.  Plates are compared in upper case by
    their letters A to Z and digits; one with none of these is ignored.
    """
    registers = [load_table(spark, data_dir, t).select("export_date", "plate", "vehicle_id")
                 for t in ("vehicle_exports", "partner_vehicle_exports")]
    plate = F.regexp_replace(F.upper("plate"), "[^A-Z0-9]", "")
    held = (registers[0].unionByName(registers[1]).withColumn("plate", plate)
            .where((F.col("plate") != "") & F.col("vehicle_id").isNotNull()))
    return (held.groupBy("export_date", "plate")
            .agg(F.array_sort(F.collect_set(F.col("vehicle_id").cast("long"))).alias("vehicle_ids"))
            .where(F.size("vehicle_ids") > 1))


VEHICLE_PLATE_CONFLICTS_SQL = """
WITH held AS (
  SELECT export_date, regexp_replace(upper(plate), '[^A-Z0-9]', '', 'g') AS plate, vehicle_id
  FROM (SELECT export_date, plate, vehicle_id FROM vehicle_exports
        UNION ALL SELECT export_date, plate, vehicle_id FROM partner_vehicle_exports))
SELECT export_date, plate, list_sort(list(DISTINCT vehicle_id)) AS vehicle_ids
FROM held WHERE plate <> '' AND vehicle_id IS NOT NULL
GROUP BY export_date, plate HAVING count(DISTINCT vehicle_id) > 1
"""
