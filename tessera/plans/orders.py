"""Jobs over the order / line-item star schema.

Joins run from the fact (lineitem) outwards.  nation and region are fixed
reference tables (25 and 5 rows at every scale) and are broadcast; orders
and customer grow with the data and are left to the planner, which
sort-merges them or broadcasts them when adaptive execution measures them
as small.  Money is summed as exact decimals and cast to double once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import exact_sum_as_double, net_price
from ..operators.quality import count_violations, orphan_rows, profile_columns, repeated_key_rows
from ..operators.summaries import rollup_totals
from ..operators.writes import read_partitioned, write_partitions
from ..session import new_work_path
from ..sources.tables import load_table


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items joined to order, customer, nation and region.

    Columns: region, nation, order_year, net (exact decimal net price).
    Rows without a match at any step are left out (inner joins).
    """
    li = load_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_extendedprice", "l_discount")
    o = load_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    c = load_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    n = load_table(spark, data_dir, "nation").select("n_nationkey", "n_name", "n_regionkey")
    r = load_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    geo = n.join(F.broadcast(r), n.n_regionkey == r.r_regionkey)
    cust = c.join(F.broadcast(geo), c.c_nationkey == geo.n_nationkey)
    orders = o.join(cust, o.o_custkey == cust.c_custkey)
    lines = li.join(orders, li.l_orderkey == orders.o_orderkey)
    return lines.select(
        F.col("r_name").alias("region"),
        F.col("n_name").alias("nation"),
        F.year("o_orderdate").cast("int").alias("order_year"),
        net_price("l_extendedprice", "l_discount").alias("net"))


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and line count per customer region and order year."""
    return (priced_lines(spark, data_dir)
            .groupBy("region", "order_year")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 exact_sum_as_double(F.col("net")).alias("net_revenue")))


REVENUE_BY_REGION_YEAR_SQL = """
SELECT r_name AS region,
       CAST(year(o_orderdate) AS INTEGER) AS order_year,
       count(*) AS line_count,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12, 2))
                * (1 - CAST(l_discount AS DECIMAL(4, 2)))) AS DOUBLE) AS net_revenue
FROM lineitem
JOIN orders   ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation   ON c_nationkey = n_nationkey
JOIN region   ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""


def region_nation_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue subtotals down region > nation > order year with a level id."""
    out = rollup_totals(priced_lines(spark, data_dir), ["region", "nation", "order_year"],
                        {"net_revenue": F.col("net")}, count_name="line_count")
    return out.select("region", "nation", "order_year", "level", "line_count",
                      F.col("net_revenue").cast("double").alias("net_revenue"))


REGION_NATION_YEAR_ROLLUP_SQL = """
WITH lines AS (
  SELECT r_name AS region, n_name AS nation,
         CAST(year(o_orderdate) AS INTEGER) AS order_year,
         CAST(l_extendedprice AS DECIMAL(12, 2)) * (1 - CAST(l_discount AS DECIMAL(4, 2))) AS net
  FROM lineitem
  JOIN orders   ON l_orderkey = o_orderkey
  JOIN customer ON o_custkey = c_custkey
  JOIN nation   ON c_nationkey = n_nationkey
  JOIN region   ON n_regionkey = r_regionkey)
SELECT region, nation, order_year,
       CAST(grouping(region, nation, order_year) AS INTEGER) AS level,
       count(*) AS line_count,
       CAST(sum(net) AS DOUBLE) AS net_revenue
FROM lines
GROUP BY ROLLUP (region, nation, order_year)
"""


def profile_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, exact distinct count, min and max of every customer column."""
    return profile_columns(load_table(spark, data_dir, "customer"))


def profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB statement of a column profile; ``columns`` pairs each name with
    how its values are written: 'num' (numbers), 'text' or 'instant'."""
    parts = []
    for name, kind in columns:
        if kind == "instant":
            lo = f"strftime(min({name}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
            hi = f"strftime(max({name}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
        else:
            lo, hi = f"CAST(min({name}) AS VARCHAR)", f"CAST(max({name}) AS VARCHAR)"
        parts.append(f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, "
                     f"count(DISTINCT {name}) AS distinct_count, {lo} AS min_value, "
                     f"{hi} AS max_value FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_CUSTOMER_SQL = profile_sql("customer", [
    ("c_custkey", "num"), ("c_name", "text"), ("c_nationkey", "num"), ("c_acctbal", "num"),
    ("c_mktsegment", "text")])


def check_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of not-null, uniqueness, range and foreign-key rules in lineitem.

    A rule whose test is unknown because of a null counts as broken.  Parent
    order keys are de-duplicated before their join so that a repeated one cannot
    multiply line rows; part and supplier keys are counted before theirs.
    """
    li = load_table(spark, data_dir, "lineitem")
    orders = (load_table(spark, data_dir, "orders")
              .groupBy("o_orderkey").agg(F.min("o_orderdate").alias("o_orderdate"))
              .withColumn("__order_found", F.lit(True)))
    j = li.join(orders, li.l_orderkey == orders.o_orderkey, "left")
    rules = {
        "not_null_l_orderkey": F.col("l_orderkey").isNull(),
        "not_null_l_partkey": F.col("l_partkey").isNull(),
        "not_null_l_suppkey": F.col("l_suppkey").isNull(),
        "ship_after_order": F.coalesce(F.col("l_shipdate") < F.col("o_orderdate"), F.lit(True)),
        "discount_range": F.coalesce(~F.col("l_discount").between(0, 0.10), F.lit(True)),
        "quantity_positive": F.coalesce(~(F.col("l_quantity") > 0), F.lit(True)),
        "fk_orders": F.col("l_orderkey").isNotNull() & F.col("__order_found").isNull(),
    }
    unique = repeated_key_rows(li.select("l_orderkey", "l_linenumber"),
                               ["l_orderkey", "l_linenumber"], "unique_order_line")
    parts = orphan_rows(li, "l_partkey", load_table(spark, data_dir, "part"), "p_partkey", "fk_part")
    suppliers = orphan_rows(li, "l_suppkey", load_table(spark, data_dir, "supplier"), "s_suppkey", "fk_supplier")
    return count_violations(j, rules, extra=[unique, parts, suppliers])


CHECK_LINEITEM_SQL = """
WITH o AS (SELECT o_orderkey, min(o_orderdate) AS o_orderdate FROM orders GROUP BY 1),
j AS (
  SELECT l.*, o.o_orderdate, o.o_orderkey IS NOT NULL AS has_order,
         l.l_partkey IN (SELECT p_partkey FROM part) AS has_part,
         l.l_suppkey IN (SELECT s_suppkey FROM supplier) AS has_supp
  FROM lineitem l LEFT JOIN o ON l.l_orderkey = o.o_orderkey),
pairs AS (SELECT l_orderkey, l_linenumber, count(*) AS n FROM lineitem GROUP BY 1, 2)
SELECT 'not_null_l_orderkey' AS rule_name, CAST(count_if(l_orderkey IS NULL) AS BIGINT) AS violations FROM j
UNION ALL SELECT 'not_null_l_partkey', count_if(l_partkey IS NULL) FROM j
UNION ALL SELECT 'not_null_l_suppkey', count_if(l_suppkey IS NULL) FROM j
UNION ALL SELECT 'unique_order_line', coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM pairs
UNION ALL SELECT 'ship_after_order', count_if(coalesce(l_shipdate < o_orderdate, true)) FROM j
UNION ALL SELECT 'discount_range',
  count_if(coalesce(NOT (l_discount BETWEEN 0 AND 0.10), true)) FROM j
UNION ALL SELECT 'quantity_positive', count_if(coalesce(NOT (l_quantity > 0), true)) FROM j
UNION ALL SELECT 'fk_orders', count_if(l_orderkey IS NOT NULL AND NOT has_order) FROM j
UNION ALL SELECT 'fk_part', count_if(l_partkey IS NOT NULL AND NOT coalesce(has_part, false)) FROM j
UNION ALL SELECT 'fk_supplier', count_if(l_suppkey IS NOT NULL AND NOT coalesce(has_supp, false)) FROM j
"""

ORDERS_SCHEMA = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])


def orders_by_year_write(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write orders partitioned by order year, rewrite the latest year, read back.

    The rerun replaces only the partition it contains, so the folder still
    holds every order exactly once.  The latest year is found with a
    one-row aggregate; only that number reaches the driver.
    """
    path = out_path or new_work_path(spark, "orders_by_year")
    orders = load_table(spark, data_dir, "orders").withColumn(
        "order_year", F.year("o_orderdate").cast("int"))
    write_partitions(orders, path, ["order_year"])
    latest = orders.agg(F.max("order_year")).first()[0]
    if latest is not None:
        write_partitions(orders.where(F.col("order_year") == latest), path, ["order_year"])
    schema = T.StructType(ORDERS_SCHEMA.fields + [T.StructField("order_year", T.IntegerType())])
    return read_partitioned(spark, path, schema)


ORDERS_BY_YEAR_WRITE_SQL = """
SELECT *, CAST(year(o_orderdate) AS INTEGER) AS order_year FROM orders
"""
