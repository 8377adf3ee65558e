"""Near-duplicate documents by one-permutation min-hash and exact set overlap.

1. Each text becomes a set of hashed word shingles and, from it, one band key
   per band (``tessera.llm.shingles``).  Texts with equal sets form a class
   straight away, and only its smallest id goes on.
2. Documents that share a band key are candidates.  A bucket of candidates gives
   star-shaped pairs: each member with a few leaders, never with all others, so
   the pairs grow with the members.  Leaders are the bucket's most central
   members, those with the most company over all bands; between copies of one
   original that is the copy with the fewest changes, which links with others
   more than any other does.
3. A pair is a link if its full sets overlap enough.  Links join components.
   Buckets whose members still lie in several components get their next
   leaders, until a round of new leaders adds no link.
4. Some buckets then still hold members of different components that were never
   compared, as in a family of texts from one template.  Sets that overlap enough
   share one of their rarest shingles, so these members are joined by those, which
   misses no link between them (``_rarest_shingles``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import bound_batches
from tessera.llm.shingles import Sketcher, shingle_hashes
from tessera.operators.components import connected_components
from tessera.operators.writes import written
from tessera.sources.tables import load_table

# 48 bands of 6 bins: two sets of similarity 0.8 share no band once in two
# million times, two of similarity 0.3 share one in thirty.
BANDS, ROWS = 48, 6
LEADERS = 8

# Ids (8 bytes each) that may be broadcast to pick their texts from the corpus.
BROADCAST_IDS = 1_000_000

# Shingles are counted by this many leading bits of their hashes.
COUNTED_BITS = 20

SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal shingle sets) and bands."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(BANDS, ROWS)
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                pa.array([sketcher.band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketches, SKETCH)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and its full shingle set as ``array<long>``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([shingle_hashes(t.as_py(), words).view("int64") for t in batch.column(1)],
                         pa.list_(pa.int64()))], names=["node", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sets, "node long, shingles array<long>")


def _star_pairs(members: DataFrame, first: int, last: int, percent: int) -> DataFrame:
    """Pairs (a: a leader of rank first to last in a bucket, b: a member) of
    different components whose set sizes allow a link, with the shared buckets."""
    order = Window.partitionBy("band").orderBy(F.desc("company"), "node")
    leaders = (members.withColumn("rank", F.row_number().over(order))
               .where(F.col("rank") <= last).where(F.col("rank") >= first)
               .select("band", F.col("node").alias("a"), F.col("n").alias("a_n"),
                       F.col("company").alias("a_company"), F.col("component").alias("a_component")))
    sizes_fit = F.least("n", "a_n") * 100 >= F.greatest("n", "a_n") * percent
    return (members.join(leaders, "band")
            .where((F.col("component") != F.col("a_component")) & sizes_fit)
            .groupBy("a", F.col("node").alias("b")).agg(F.count("*").alias("shared"),
                                                        F.first("a_company").alias("a_company")))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by ``percent`` of their union."""
    one, other = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.select("a", "b").join(one, "a").join(other, "b")
            .where(both * 100 >= (F.size("a_set") + F.size("b_set") - both) * percent).select("a", "b"))


def _rarest_shingles(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """Each set's rarest shingles: node, n (the set's size), place (from 0, the
    rarest) and band (the shingle).

    With all shingles in one order, two sets that overlap in c shingles share one
    among the first n - c + 1 of each.  A link with a set of any size needs an
    overlap of ``percent`` of n, so the first n * (100 - percent) / 100 + 1 are
    enough.  Any order is right; the rarest first gives the fewest candidates, and
    for that, counts of hash ranges will do.
    """
    slot = F.shiftrightunsigned("shingle", 64 - COUNTED_BITS).alias("slot")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot).count().toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["count"].to_numpy()
    shared = spark.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, sizes = [], []
            for shingles in batch.column(1):
                hashes = shingles.values.to_numpy()
                slots = hashes.view(np.uint64) >> np.uint64(64 - COUNTED_BITS)
                order = np.lexsort((hashes, shared.value[slots]))
                firsts.append(hashes[order[:len(hashes) * (100 - percent) // 100 + 1]])
                sizes.append(len(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
                names=["node", "n", "rarest"])

    return (sets.select("node", "shingles").mapInArrow(rarest, "node long, n long, rarest array<long>")
            .select("node", "n", F.posexplode("rarest").alias("place", "band")))


def _in_smaller_set(percent: int) -> Column:
    """Whether a link with a set of the same size or a larger one can have its
    first common shingle at this place."""
    return (F.col("n") - F.col("place")) * (100 + percent) >= F.col("n") * 2 * percent


def _remaining_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can link, by their rarest shingles.

    In such a pair, one member at least is outside the component that most holders
    of the shingle belong to, so that component is never joined with itself.
    """
    holders = rare.groupBy("band", "component").agg(F.count("*").alias("holders"))
    main = (holders.groupBy("band").agg(F.max_by("component", "holders").alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("band", "main"))
    rare = rare.join(main, "band").withColumn("is_main", F.col("component") == F.col("main")).drop("main")
    small = rare.where(_in_smaller_set(percent))
    large = rare.select("band", *[F.col(c).alias(f"b_{c}") for c in ("node", "n", "place", "component", "is_main")])
    n, b_n = F.col("n"), F.col("b_n")
    common = F.least(n - F.col("place"), b_n - F.col("b_place"))  # at most, from this shingle on
    can_link = ((F.col("component") != F.col("b_component"))
                & ((n < b_n) | ((n == b_n) & (F.col("node") < F.col("b_node")))) & (n * 100 >= b_n * percent)
                & (common * (100 + percent) >= (n + b_n) * percent))
    return (small.where("NOT is_main").join(large, "band").where(can_link)
            .unionByName(small.where("is_main").join(large.where("NOT b_is_main"), "band").where(can_link))
            .select(F.col("node").alias("a"), F.col("b_node").alias("b")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by at least
    ``percent`` of their union, directly or through others.

    ``docs`` has doc_id and text; further columns are ignored.  Returns, for each
    row, doc_id, n_shingles (the set's size), component_id (the smallest doc_id
    that links lead to, its own included) and kept (it is that document).

    A null, empty or blank text has no shingle and links with nothing; one with
    fewer words than a shingle counts as a single shingle.  Rows that repeat an
    id are judged each by its text, but share their component.  A row without an
    id is in no group: its component is null and it is kept.
    """
    bound_batches(spark)
    sketches = written(spark, sketch(docs, words), "sketches")
    classes = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
               .groupBy("set_key").agg(F.min("doc_id").alias("node")))
    nodes = written(spark, sketches.join(classes, "set_key").where("doc_id = node")
                     .select("node", F.col("n_shingles").alias("n"), "bands"), "classes")

    rows = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = written(spark, rows.join(shared, "band"), "buckets")
    company = written(spark, buckets.groupBy("node").agg(F.sum("size").alias("company")), "company")

    wanted = company.select(F.col("node").alias("doc_id"))
    if company.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    sets = written(spark, shingle_sets(texts, words).dropDuplicates(["node"]), "shingle-sets")

    components = company.select("node", F.col("node").alias("component"))
    alone = company.select(F.col("node").alias("a"), F.col("node").alias("b"))
    links, first, last = None, 1, 1
    while True:
        members = buckets.join(company, "node").join(components, "node")
        pairs = _star_pairs(members, first, last, percent)
        if links is None:  # one good partner settles most members
            best = F.max(F.struct("shared", "a_company", "a")).alias("best")
            pairs = pairs.groupBy("b").agg(best).select(F.col("best.a").alias("a"), "b")
        found = written(spark, _links(pairs, sets, percent), "found")
        if links is not None:
            first = last + 1
            if found.isEmpty():
                break
        last += LEADERS
        links = found if links is None else links.union(found)
        components = written(spark, connected_components(spark, links.union(alone)), "components")

    # the buckets' members beyond their leaders
    several = (buckets.where(F.col("size") > last).join(components, "node").groupBy("band")
               .agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other"))
    unsettled = written(spark, buckets.join(several, "band").select("node").distinct(), "unsettled")
    if not unsettled.isEmpty():
        rare = written(spark, _rarest_shingles(spark, sets.join(unsettled, "node"), percent), "rarest")
        # one leader for each shingle first: it settles most holders of a common one
        members = rare.where(_in_smaller_set(percent)).join(company, "node").join(components, "node")
        for pairs_of in (lambda: _star_pairs(members, 1, 1, percent),
                         lambda: _remaining_pairs(rare.join(components, "node"), percent)):
            found = written(spark, _links(pairs_of(), sets, percent), "found")
            if not found.isEmpty():
                links = links.union(found)
                components = written(spark, connected_components(spark, links.union(alone)), "components")

    joined = classes.join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(joined, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Of rows that repeat an id, one stays; rows without an id all stay.
    """
    groups = near_duplicates(spark, docs, words, percent)
    kept = groups.where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return (docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    return near_duplicates(spark, load_table(spark, data_dir, "documents"), words=2, percent=80)
