"""Ranked keyword search over documents, by a compressed quadtree of term impacts.

The index cuts the corpus into blocks.  A block is a grid with a row for each term and
a column for each document, whose cells hold the term's impact on the document's
score.  A quadtree (K2-treap) covers the grid: each node stands for a square with at
least one filled cell, and knows the greatest impact in it.

A query's terms each follow the path of their own row down the tree, all for the same
range of documents at a time.  Their greatest impacts bound the score of any document
in the range.  The most promising ranges are followed to the end first; then only those
are that can still beat the scores found.

Terms are runs of letters and digits, A-Z in lower case; all characters beyond ASCII
count as letters.  Scores are integers, so they do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import bound_batches
from tessera.operators.writes import written
from tessera.sources.tables import load_table

BLOCK_DOCS, BLOCK_BYTES = 4096, 16 << 20
QUERIES_AT_ONCE = 10_000  # sent to the workers together
GROUP = 32                # queries that descend a tree together
BEAM = 32                 # ranges a query follows first, on each level
IMPACT_BITS = 20          # impacts are below a million

INDEX = ("doc_ids array<long>, terms binary, holders binary, sizes array<int>, children binary, drops binary, "
         "corpus long")

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms in order, with repeats."""
    return (text or "").encode().translate(_PLAIN).split()


def _hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Move the bits of numbers below 2**32 to the even places."""
    x = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Quadtree:
    """Greatest values in the squares of a sparse grid, level by level.

    ``children`` holds four bits for each node, by quadrant (row half, column half).
    ``greatest`` holds the values, and ``first`` the place of a node's first child.
    """

    def __init__(self, children: list[np.ndarray], greatest: list[np.ndarray]):
        self.children, self.greatest = children, greatest
        self.first = [np.cumsum(n) - n for n in map(np.bitwise_count, children)]
        self.first = [f.astype(np.int32) for f in self.first]

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Quadtree:
        """From the filled cells, each given once, with values below 2**20."""
        levels = int(max(rows.max(), columns.max())).bit_length()
        bits = np.uint64(IMPACT_BITS)
        cells = np.sort((_spread(rows) << np.uint64(1) | _spread(columns)) << bits | values.astype(np.uint64))
        codes, greatest = cells >> bits, [(cells & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int32)]
        children = []
        for _ in range(levels):
            quadrant, codes = (codes & np.uint64(3)).astype(np.uint8), codes >> np.uint64(2)
            at = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            children.append(np.bitwise_or.reduceat(np.uint8(1) << quadrant, at))
            greatest.append(np.maximum.reduceat(greatest[-1], at))
            codes = codes[at]
        return cls(children[::-1], greatest[::-1])

    def packed(self) -> tuple[list[int], bytes, bytes]:
        """Nodes on each level, their children, and by how much the value of each node
        that is no only child is below its parent's."""
        drops = [self.greatest[0]]
        for children, above, below in zip(self.children, self.greatest, self.greatest[1:]):
            n = np.bitwise_count(children)
            drops.append((np.repeat(above, n) - below)[np.repeat(n > 1, n)])
        return [len(c) for c in self.children], b"".join(self.children), np.concatenate(drops).tobytes()

    @classmethod
    def unpack(cls, sizes: list[int], children: bytes, drops: bytes) -> Quadtree:
        levels = np.split(np.frombuffer(children, np.uint8), np.cumsum(sizes)[:-1]) if sizes else []
        drops, at = np.frombuffer(drops, np.int32), 1
        greatest = [drops[:1]]
        for of_level in levels:
            n = np.bitwise_count(of_level)
            below, several = np.repeat(greatest[-1], n), np.repeat(n > 1, n)
            count = int(np.count_nonzero(several))
            below[several] -= drops[at:at + count]
            at += count
            greatest.append(below)
        return cls(levels, greatest)

    def descend(self, query: np.ndarray, row: np.ndarray, weight: np.ndarray, columns: int,
                least: np.ndarray, beam: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, column, score) of columns that may be among the best.

        ``query``, ``row`` and ``weight`` list the queries' terms; a column's score is the
        sum of its values in a query's rows, by weight.  Ranges of columns are followed
        while their bound is above 0 and at ``least`` of their query, or only the best
        ``beam`` of each level.
        """
        levels, queries = len(self.children), len(least)
        node, column = np.zeros(len(row), np.int32), np.zeros(len(row), np.int64)
        for level in range(levels + 1):
            width = (columns - 1 >> levels - level) + 1
            bounds = np.bincount(query * width + column, weight * self.greatest[level][node], queries * width)
            bounds = bounds.reshape(queries, width)
            floor = np.maximum(least, 1)
            if beam and width > beam:
                floor = np.maximum(floor, np.partition(bounds, width - beam, 1)[:, width - beam])
            follow = bounds >= floor[:, None]
            if level == levels:
                found = np.nonzero(follow)
                return *found, bounds[found].astype(np.int64)
            keep = follow[query, column]
            query, row, weight, node, column = (x[keep] for x in (query, row, weight, node, column))
            half = (row >> levels - level - 1 & 1) << 1
            of_node, first = self.children[level][node], self.first[level][node]
            parts = []
            for side in (0, 1):
                bit = np.left_shift(1, half + side).astype(np.uint8)
                has = np.flatnonzero(of_node & bit)
                child = first[has] + np.bitwise_count(of_node[has] & bit[has] - np.uint8(1))
                parts.append((query[has], row[has], weight[has], child, column[has] * 2 + side))
            query, row, weight, node, column = map(np.concatenate, zip(*parts))


def build_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """An index of ``docs`` (doc_id and text; further columns are ignored), to be written
    once and searched often: one row for each block of documents.

    Null texts have no terms, and rows without an id are left out.  Impacts depend on
    document lengths in proportion to the corpus's mean, so the texts are read twice.
    """
    bound_batches(spark)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(terms_of(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(n)]), pa.array([sum(n)])],
                                             names=["documents", "terms"])

    totals = docs.select("text").mapInArrow(lengths, "documents long, terms long").agg(
        F.sum("documents"), F.sum("terms")).first()
    documents, all_terms = (x or 0 for x in totals)

    def block(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        number: dict[bytes, int] = {}
        terms = np.array([number.setdefault(t, len(number)) for words in texts for t in words], np.int64)
        n = np.array(list(map(len, texts)))
        cells, times = np.unique(np.repeat(np.arange(len(n)), n) << 32 | terms, return_counts=True)
        column, term = cells >> 32, cells & 0xFFFFFFFF
        length = 75 + 25 * n[column] * documents // all_terms
        impact = 1_000_000_000 * times // (1000 * times + 12 * length)
        # terms that equally many documents hold get neighbouring rows, for close bounds
        holders = np.bincount(term)
        by_holders = np.argsort(-holders, kind="stable")
        row = np.empty(len(holders), np.int64)
        row[by_holders] = np.arange(len(holders))
        sizes, children, drops = Quadtree.build(row[term], column, impact).packed()
        columns = [ids, _hashes(list(number))[by_holders].tobytes(), holders[by_holders].astype(np.int32).tobytes(),
                   sizes, children, drops, documents]
        types = [pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.binary(),
                 pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)],
                                          names=[c.split()[0] for c in INDEX.split(", ")])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[list[bytes]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = terms_of(text)
                if words:
                    ids.append(doc_id)
                    texts.append(words)
                    size += len(text)
                if len(ids) == BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield block(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield block(ids, texts)

    return docs.mapInArrow(blocks, INDEX)


def _holders(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many documents hold each of these terms, given by sorted hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, holders in zip(*(c.to_pylist() for c in batch.columns)):
                _, row, place = np.intersect1d(np.frombuffer(terms, np.uint64), wanted, True, return_indices=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), pa.array(np.frombuffer(holders, np.int32)[row].astype(np.int64))],
                    names=["place", "holders"])

    found = (index.select("terms", "holders").mapInArrow(count, "place long, holders long")
             .groupBy("place").agg(F.sum("holders").alias("holders")).toArrow())
    out = np.zeros(len(wanted), np.int64)
    out[found["place"].to_numpy()] = found["holders"].to_numpy()
    return out


def search(index: DataFrame, queries: list[str | None], top: int) -> DataFrame:
    """The ``top`` documents for each query: query (its place in the list), rank from 1,
    doc_id and score.  Documents that share no term are left out; of equal scores, the
    smaller doc_id comes first."""
    corpus = index.select("corpus").first()
    terms = [Counter(terms_of(q)) for q in queries]
    wanted = np.unique(_hashes(list(set().union(*terms))))
    weights = np.array([math.floor(1000 * math.log((2 * corpus[0] + 2) / (2 * n + 1)))
                        for n in _holders(index, wanted).tolist()]) if corpus else np.zeros(len(wanted))
    of_query = np.repeat(np.arange(len(terms)), list(map(len, terms)))
    place = np.searchsorted(wanted, _hashes([t for words in terms for t in words]))
    weight = weights[place] * np.array([n for words in terms for n in words.values()])
    shared = index.sparkSession.sparkContext.broadcast((wanted, of_query, place, weight, len(queries)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, of_query, place, weight, queries = shared.value
        least = np.zeros(queries, np.int64)  # the last of the best scores so far
        for batch in batches:
            for ids, hashes, sizes, children, drops in zip(*(c.to_pylist() for c in batch.columns)):
                tree, ids = Quadtree.unpack(sizes, children, drops), np.array(ids)
                _, row, at = np.intersect1d(np.frombuffer(hashes, np.uint64), wanted, True, return_indices=True)
                row_of = np.full(len(wanted), -1)
                row_of[at] = row
                found = []
                for low in range(0, queries, GROUP):
                    its_least = least[low:low + GROUP]
                    mine = slice(*np.searchsorted(of_query, [low, low + GROUP]))
                    rows = row_of[place[mine]]
                    here = np.flatnonzero(rows >= 0)
                    if not len(here):
                        continue
                    start = of_query[mine][here] - low, rows[here], weight[mine][here], len(ids)
                    for beam in (BEAM, None):
                        query, column, score = tree.descend(*start, its_least, beam)
                        order = np.lexsort((ids[column], -score, query))
                        query, column, score = query[order], column[order], score[order]
                        rank = np.arange(len(query)) - np.searchsorted(query, query)
                        last = rank == top - 1
                        its_least[query[last]] = np.maximum(its_least[query[last]], score[last])
                    found.append(np.stack([query + low, ids[column], score])[:, rank < top])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, 1)],
                                                     names=["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (index.select("doc_ids", "terms", "sizes", "children", "drops")
            .mapInArrow(best, "query long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The documents that are closest to each benchmark item by their words: item_id,
    rank, doc_id and score.  Repeated items are searched for once each."""
    index = written(spark, build_index(spark, load_table(spark, data_dir, "documents")), "lexical-index")
    items = load_table(spark, data_dir, "benchmark").select("item_id", "text")
    parts = 1 + items.count() // QUERIES_AT_ONCE
    items = written(spark, items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))), "items")
    results = None
    for part in range(parts):
        rows = items.where(F.col("part") == part).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "query long, item_id long")
        found = search(index, [r["text"] for r in rows], top).join(F.broadcast(names), "query")
        results = found if results is None else results.unionByName(found)
    return results.select("item_id", "rank", "doc_id", "score")
