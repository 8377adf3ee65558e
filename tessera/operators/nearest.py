"""The most similar vectors for every vector of a table, by cosine.

1. Vectors of one direction form a class, whose members are each other's nearest.  One
   vector stands for the class from there on, so copies cost nothing, however many.
2. Directions fall into cells, each with those that are closest to its centre.  The
   centres are fitted to a bounded sample; every vector is assigned.
3. A cell is searched together with the cells next to it.  How many it takes is measured
   for each table: a few vectors are compared with all others, and the search goes as far
   as their true neighbours lie.  Where vectors form groups, that is a small part of the
   table; where they have no structure, no index can tell where to look, and nearly all
   cells are compared.
4. Cells are stored in blocks of a few thousand vectors, and one task compares one block
   with another by a matrix product and keeps the best of each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .writes import written

BLOCK = 4096  # vectors that are compared with as many others at once
MAX_CELLS = 2048  # bounds the centres that every task holds
SAMPLE_PER_CELL = 32  # vectors that the centres are fitted to
QUERIES = 256  # vectors that are compared with all others to see how far to search
RECALL = 0.96  # share of their nearest that the search has to reach

PAIRS = "class long, other long, similarity float"


def unit_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, unit) of all vectors that have a direction: without nulls, NaN and infinite
    values, and not all zero.  ``unit`` is the vector scaled to length 1."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.forall("v", finite)).withColumn("most", F.array_max(F.transform("v", F.abs))).where("most > 0"))
    scaled = F.transform("v", lambda x: x / F.col("most"))  # or squares could overflow
    rows = rows.select("id", scaled.alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return (rows.withColumn("length", length)
            .select("id", F.transform("v", lambda x: x / F.col("length")).cast("array<float>").alias("unit")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_centres(sample: np.ndarray, cells: int, steps: int = 8) -> np.ndarray:
    """Centres of ``cells`` groups of unit vectors, by k-means on the sphere."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(steps):
        nearest = (sample @ centres.T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], first)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = centres.copy()
        centres[found] = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres[found])
    return centres


def best_of(similarity: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` greatest values, in any order."""
    k = min(k, similarity.shape[1])
    return np.argpartition(similarity, -k, axis=1)[:, -k:]


def _cells_to_search(spark: SparkSession, assigned: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Pairs of a cell and one that its vectors are compared with."""
    width = centres.shape[1]
    near = np.argsort(-(centres @ centres.T), axis=1, kind="stable")
    place = np.empty_like(near)
    np.put_along_axis(place, near, np.arange(len(centres))[None, :], axis=1)
    np.fill_diagonal(place, 0)
    asked = assigned.orderBy(F.xxhash64("class")).limit(QUERIES).toArrow()
    queries = _matrix(asked["unit"].combine_chunks(), width)
    ids, own = asked["class"].to_numpy(), asked["cell"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarity = queries @ _matrix(batch.column(2), width).T
            similarity[ids[:, None] == batch.column(0).to_numpy()] = -2
            best = best_of(similarity, k)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(ids)), best.shape[1])),
                pa.array(batch.column(1).to_numpy()[best].ravel()),
                pa.array(np.take_along_axis(similarity, best, 1).ravel())], names=["query", "cell", "similarity"])

    compared = assigned.select("class", "cell", "unit").mapInArrow(compare, "query long, cell int, similarity float")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("similarity")))
    true = compared.where("similarity > -2").withColumn("rank", best).where(F.col("rank") <= k).toArrow()
    reach = place[own[true["query"].to_numpy()], true["cell"].to_numpy()]
    searched = np.arange(len(centres)) <= (np.quantile(reach, RECALL, method="higher") if len(reach) else 0)
    # small cells take further ones, until each vector meets k others
    sizes = np.zeros(len(centres), int)
    for cell, n in assigned.groupBy("cell").count().collect():
        sizes[cell] = n
    met = np.cumsum(sizes[near], axis=1) - sizes[near]  # in nearer cells
    cell, at = np.nonzero(searched | (met <= k))
    return np.column_stack([cell, near[cell, at]])


def _compare_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, units, other_ids, other_units = (batch.column(c)[row].values.to_numpy() for c in range(4))
            others = other_units.reshape(len(other_ids), -1)
            for at in range(0, len(ids), BLOCK // 4):
                part = ids[at:at + BLOCK // 4]
                similarity = units.reshape(len(ids), -1)[at:at + len(part)] @ others.T
                similarity[part[:, None] == other_ids] = -2
                best = best_of(similarity, k)
                found = np.take_along_axis(similarity, best, 1).ravel()
                keep = found > -2
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(part, best.shape[1])[keep]), pa.array(other_ids[best].ravel()[keep]),
                    pa.array(found[keep])], names=["class", "other", "similarity"])


def _near_classes(spark: SparkSession, classes: DataFrame, width: int, count: int, k: int) -> DataFrame:
    """(class, other, similarity): the nearest classes of each, among ``count`` classes
    whose vectors have ``width`` values; some more than ``k`` each."""
    cells = min(MAX_CELLS, count // BLOCK + 1)
    if cells == 1:
        assigned = classes.select("class", F.lit(0).alias("cell"), "unit")
        pairs = np.zeros((1, 2), int)
    else:
        share = min(1.0, 1.2 * cells * SAMPLE_PER_CELL / count)
        sample = classes.select("unit").sample(share, seed=0).limit(2 * cells * SAMPLE_PER_CELL).toArrow()
        centres = fit_centres(_matrix(sample["unit"].combine_chunks(), width), cells)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest = (_matrix(batch.column(1), width) @ centres.T).argmax(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest), batch.column(1)],
                                                 names=["class", "cell", "unit"])

        assigned = written(spark, classes.select("class", "unit").mapInArrow(
            assign, "class long, cell int, unit array<float>"), "vector-cells")
        pairs = _cells_to_search(spark, assigned, centres, k)

    sizes = assigned.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))  # one row per cell
    member = F.struct("class", "unit")
    blocks = (assigned.join(F.broadcast(sizes), "cell")
              .groupBy("cell", F.pmod(F.xxhash64("class"), "parts").alias("part"))
              .agg(F.collect_list(member).alias("members"))
              .select("cell", "part", F.col("members.class").alias("ids"), F.flatten("members.unit").alias("units")))
    blocks = written(spark, blocks, "vector-blocks")
    searched = spark.createDataFrame(pa.table({
        "cell": pa.array(pairs[:, 0], pa.int32()),
        "other_cell": pa.array(pairs[:, 1], pa.int32())}))
    others = blocks.select(F.col("cell").alias("other_cell"), F.col("part").alias("other_part"),
                           F.col("ids").alias("other_ids"), F.col("units").alias("other_units"))
    # blocks meet by number; their vectors are added to evenly spread pairs
    numbers = (blocks.select("cell", "part").join(searched, "cell")
               .join(others.select("other_cell", "other_part"), "other_cell")
               .repartition("cell", "part", "other_cell", "other_part"))
    return (numbers.join(blocks, ["cell", "part"]).join(others, ["other_cell", "other_part"])
            .select("ids", "units", "other_ids", "other_units")
            .mapInArrow(lambda batches: _compare_blocks(batches, k), PAIRS))


def _first(entries: Column, n: int) -> Column:
    return F.slice(F.sort_array(entries, asc=False), 1, n)


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, key: str, vector: str, k: int = 10) -> DataFrame:
    """(id, rank, neighbour, similarity): the ``k`` most similar others of every vector.

    ``key`` names a column of unique long ids, ``vector`` an array of numbers.  Vectors
    without a direction (null, empty, all zero, or with a null or infinite value) are left
    out; only vectors of equal length are compared.  A vector with fewer than ``k`` others
    gets as many as there are.  Similarities are exact; about one in 25 neighbours may be
    missed for one that is a little less similar.
    """
    units = written(spark, unit_vectors(vectors, key, vector), "unit-vectors")
    classes = written(spark, units.groupBy("unit").agg(F.min("id").alias("class")), "directions")
    members = written(spark, units.join(classes, "unit").select("id", "class"), "members")
    # a class needs one more than k members, so that each has k others
    place = F.row_number().over(Window.partitionBy("class").orderBy("id"))
    heads = (members.withColumn("place", place).where(F.col("place") <= k + 1)
             .groupBy("class").agg(F.collect_list("id").alias("head")))

    near = spark.createDataFrame([], PAIRS)
    for width, count in classes.groupBy(F.size("unit")).count().collect():  # each length is a space of its own
        near = near.union(_near_classes(spark, classes.where(F.size("unit") == width), width, count, k))
    entry = lambda similarity: lambda i: F.struct(similarity.alias("similarity"), i.alias("neighbour"))
    best = near.groupBy("class").agg(_first(F.collect_list(F.struct("similarity", "other")), k).alias("best"))
    others = (best.select("class", F.inline("best")).join(heads.withColumnRenamed("class", "other"), "other")
              .select("class", F.explode(F.transform("head", entry(
                  F.least(F.col("similarity").cast("double"), F.lit(1.0))))).alias("entry"))
              .groupBy("class").agg(_first(F.collect_list("entry"), k).alias("others")))
    lists = heads.join(others, "class", "left").select("class", F.concat(
        F.transform("head", entry(F.lit(1.0))), F.coalesce("others", F.array())).alias("near"))
    mine = F.slice(F.filter("near", lambda e: e["neighbour"] != F.col("id")), 1, k)
    return (members.join(lists, "class").select("id", F.posexplode(mine).alias("place", "e"))
            .select("id", (F.col("place") + 1).alias("rank"), "e.neighbour", "e.similarity"))
