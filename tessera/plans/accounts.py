"""Driver accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import strip_spaces
from ..operators.components import connected_components
from ..sources.tables import load_table


def shared_value_links(values: DataFrame) -> DataFrame:
    """Links (a, b) between the holders of equal values (columns: kind, value, driver_id).

    Each holder is linked with the smallest one, a star that connects them all, so the
    links grow with the holders and not with their pairs.
    """
    values = values.where("value <> ''").distinct()
    centres = values.groupBy("kind", "value").agg(F.min("driver_id").alias("a"))
    return values.join(centres, ["kind", "value"]).select("a", F.col("driver_id").alias("b")).where("a < b")


def linked_driver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of drivers that share a phone, an e-mail or a vehicle, directly or through
    others, each named by its smallest driver_id.  Values that a driver no longer has
    count as well; drivers that share nothing are left out."""
    vehicles = load_table(spark, data_dir, "vehicle_exports").select(
        F.lit("vehicle").alias("kind"), F.col("vehicle_id").cast("string").alias("value"), "driver_id")
    for table in ("drivers", "driver_changes"):
        people = load_table(spark, data_dir, table)
        for kind, value in (("phone", F.regexp_replace("phone", "[^0-9]", "")),
                            ("email", F.lower(strip_spaces("email")))):
            vehicles = vehicles.unionByName(people.select(F.lit(kind).alias("kind"), value.alias("value"), "driver_id"))
    groups = connected_components(spark, shared_value_links(vehicles.where("driver_id IS NOT NULL")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("driver_id"), F.col("component").alias("group_id"), "group_size")
