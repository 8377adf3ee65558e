"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .writes import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (columns a, b, of long ids);
    a component is named by its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it knows of, so that the links shrink to one star per
    component in a number of passes logarithmic in its length.  A node with
    very many neighbours is reduced to its smallest before the shuffle, and its
    rows can be split over tasks in the join.  Links of a node to itself only
    name the node; null ends are dropped.
    """
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")) \
        .where("a IS NOT NULL AND b IS NOT NULL").distinct()
    edges, state = written(spark, edges, "links"), None
    while True:
        both = edges.select(F.col("v").alias("x"), F.col("u").alias("y")).union(
            edges.select(F.col("u").alias("x"), F.col("v").alias("y")))
        smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.where("y >= x").join(smallest, "x").select(F.col("y").alias("v"), F.col("m").alias("u"))
        large = large.union(edges.where("u = v")).distinct()
        smallest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(smallest, "v").select(F.explode(F.array(
            F.struct(F.col("v"), F.col("m").alias("u")),
            F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e")).select("e.*").distinct()
        edges = written(spark, small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
        state = now
