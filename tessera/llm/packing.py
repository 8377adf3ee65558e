"""Packing of documents into training sequences with a controlled mixture.

Every source is a queue of tokens.  Deficit round-robin serves the queues: in
each round a queue earns its share of one sequence, is served in whole units of
``unit`` tokens, and carries what it has earned but not received (its deficit)
to the next round.  The served tokens, in order, are cut every ``length``
tokens, so all sequences but the last are full, and each holds the sources in
their target proportions to within one unit.

A queue's earnings by round r are a closed formula, and so is the place of any
of its tokens in the whole order.  A worker therefore needs three things to
place a document: the tokens of its source before it in its own input block
(counted on the way), those in earlier blocks (one number per source and block)
and the totals of the queues.  The largest sources have a queue each and the others
share a fixed number, so that these stay few however many sources there are.  Deficits carry over
from one sequence and one partition to the next without any task seeing more
than its own documents, however large one source is.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.bpe import codec_of, share_tokenizer
from tessera.operators.writes import written
from tessera.session import new_work_path
from tessera.sources.tables import load_table

SEQUENCE_LENGTH = 2048
UNIT = 256  # tokens that a queue receives at once, so that pieces stay readable
END_OF_DOCUMENT = 1

UNITS_AT_ONCE = 4096  # that are placed together

# The largest sources have a queue each; all others share some, by hash.
OWN_QUEUES, SHARED_QUEUES = 400, 100

# Up to this many (source, block) offsets, of about 50 bytes, are broadcast.
BROADCAST_OFFSETS = 500_000

TOKENS = "doc_id long, source string, block int, before long, n long, ids binary"
PIECES = ("doc_id long, source string, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


class RoundRobin:
    """Places in the order in which deficit round-robin serves some queues.

    ``totals`` holds the tokens of each queue, ``shares`` what each earns; with
    shares equal to the totals, all queues run dry together.  A queue that has
    run dry earns nothing more, and the others go on in their proportions.
    """

    def __init__(self, totals: np.ndarray, shares: np.ndarray, length: int, unit: int):
        self.totals, self.length, self.unit = totals.astype(np.int64), length, unit
        self.units_a_round = np.maximum(shares / shares.sum(), 1e-12) * length / unit

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue has received before each of these rounds."""
        units = np.floor(rounds[:, None] * self.units_a_round).astype(np.int64)
        return np.minimum(units * self.unit, self.totals)

    def round_of(self, queue: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The round that serves each of these units of its queue."""
        rate = self.units_a_round[queue]
        after = np.ceil((units + 1) / rate)
        after -= np.floor((after - 1) * rate) >= units + 1  # division and product
        after += np.floor(after * rate) < units + 1         # can round differently
        return after - 1

    def _places(self, queue: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Where each of these units begins in the whole order."""
        rounds, which = np.unique(self.round_of(queue, units), return_inverse=True)
        before = self.served(rounds)
        in_round = np.cumsum(self.served(rounds + 1) - before, 1)
        earlier = np.where(queue > 0, in_round[which, queue - 1], 0)
        return before.sum(1)[which] + earlier + units * self.unit - before[which, queue]

    def pieces(self, queue: np.ndarray, first: np.ndarray, n: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, start in it, length, place in the whole order) of the pieces of
        documents that hold tokens ``first`` to ``first + n`` of their queues.  Cuts lie
        where other queues come between and where a sequence ends."""
        low = first // self.unit
        count = (first + n - 1) // self.unit - low + 1
        doc = np.repeat(np.arange(len(n)), count)
        units = low[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        place = np.concatenate([self._places(queue[doc[i:i + UNITS_AT_ONCE]], units[i:i + UNITS_AT_ONCE])
                                for i in range(0, len(doc), UNITS_AT_ONCE)] or [units])
        start = units * self.unit - first[doc]
        place -= np.minimum(start, 0)
        start = np.maximum(start, 0)
        end = np.minimum((units + 1) * self.unit - first[doc], n[doc])
        # a unit can lie across the end of a sequence: cut it there
        border = (place // self.length + 1) * self.length
        cut = border < place + end - start
        doc, start, place = (np.concatenate(x) for x in (
            (doc, doc[cut]), (start, start[cut] + border[cut] - place[cut]), (place, border[cut])))
        order = np.lexsort((start, doc))
        doc, start, place = doc[order], start[order], place[order]
        # units served in a row stay one piece
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(doc) > 0) | (np.diff(place) != np.diff(start)) | (place[1:] % self.length == 0)
        doc, start, place = doc[new], start[new], place[new]
        end = np.append(start[1:], 0)
        end[np.append(np.diff(doc) > 0, True)[:len(doc)]] = n
        return doc, start, end[:len(doc)] - start, place


def tokenize_blocks(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    """Documents as packed ids, written once: with the number of their input
    block, and the tokens of the same source before them in that block."""
    shared = share_tokenizer(spark, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, block = codec_of(shared.value), TaskContext.get().partitionId()
        end = np.int32(END_OF_DOCUMENT).tobytes()
        seen: dict[str | None, int] = {}
        for batch in batches:
            doc_ids, sources, texts = batch.columns
            ids, before, n = [], [], []
            for source, tokens in zip(sources.to_pylist(), codec.encode(texts.to_pylist())):
                packed = tokens.tobytes() + end
                ids.append(packed)
                n.append(len(packed) // 4)
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + n[-1]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, sources, pa.array([block] * len(n), pa.int32()), pa.array(before, pa.int64()),
                 pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "source", "block", "before", "n", "ids"])

    path = new_work_path(spark, "packing-tokens")
    (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
         .mapInArrow(tokenize, TOKENS)
         .write.option("compression", "zstd").parquet(path))
    return spark.read.schema(TOKENS).parquet(path)


def pack(spark: SparkSession, docs: DataFrame, mixture: Mapping[str | None, float] | None = None,
         length: int = SEQUENCE_LENGTH, unit: int = UNIT,
         tokenizer_path: str | None = None) -> DataFrame:
    """Cut documents into the pieces of full training sequences.

    ``docs`` has doc_id, source and text; further columns are ignored.
    ``mixture`` gives the sources' target weights (a source that it does not
    name gets the smallest of them; sources that share a queue add theirs up); without it, every sequence has the
    proportions of the whole input.  Returns one row per piece: doc_id, source,
    start (the document's ids before it), length, doc_tokens, sequence_id,
    offset (its place there) and ids (packed little-endian 32-bit).

    Each document ends with id 1, so a null or empty text is one token.  Every
    id lies in exactly one piece, rows with equal or null ids included; a null
    source is a queue of its own.  Only the last sequence can be short.  No
    rows give no pieces.
    """
    if not 0 < unit <= length:
        raise ValueError("unit must lie between 1 and length")
    tokens = tokenize_blocks(spark, docs, tokenizer_path)
    by_block = tokens.groupBy("source", "block").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    path = new_work_path(spark, "packing-offsets")
    by_block.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(path)
    offsets = spark.read.schema("source string, block int, n long, earlier long").parquet(path)

    queued = written(spark, _queues(offsets, mixture), "packing-queues")
    totals = {r["queue"]: r for r in queued.groupBy("queue").agg(
        F.sum("n").alias("n"), F.sum("weight").alias("weight")).collect()}  # one row for each queue
    amounts, shares = np.zeros((2, OWN_QUEUES + SHARED_QUEUES))
    for queue, total in totals.items():
        amounts[queue], shares[queue] = total["n"], total["weight"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(amounts)
        robin = RoundRobin(amounts[used], shares[used], length, unit)
        for batch in batches:
            if not batch.num_rows:
                continue
            queue, first, n = (c.to_numpy() for c in batch.columns[2:5])
            doc, start, size, place = robin.pieces(np.searchsorted(used, queue), first, n)
            ids = batch.column(5).to_pylist()
            parts = [ids[d][a:b] for d, a, b in zip(doc.tolist(), (4 * start).tolist(), (4 * (start + size)).tolist())]
            rows = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start), pa.array(size),
                 pa.array(n[doc]), pa.array(place // length), pa.array(place % length), pa.array(parts, pa.binary())],
                names=[c.split()[0] for c in PIECES.split(", ")])

    lookup = offsets.join(queued, F.col("source").eqNullSafe(F.col("queued_source"))).select(
        F.col("source").alias("of_source"), F.col("block").alias("of_block"), "queue",
        (F.col("earlier") + F.col("sources_before")).alias("earlier"))
    if offsets.count() <= BROADCAST_OFFSETS:
        lookup = F.broadcast(lookup)
    placed = tokens.join(lookup, F.col("source").eqNullSafe(F.col("of_source"))
                         & (F.col("block") == F.col("of_block")))
    return placed.select("doc_id", "source", "queue", (F.col("earlier") + F.col("before")).alias("first"),
                         "n", "ids").mapInArrow(cut, PIECES)


def _queues(offsets: DataFrame, mixture: Mapping[str | None, float] | None) -> DataFrame:
    """The queue of each source: queued_source, n (its tokens), weight, queue and
    sources_before (tokens of other sources that stand before it there)."""
    spark = offsets.sparkSession
    sources = offsets.groupBy(F.col("source").alias("queued_source")).agg(F.sum("n").alias("n"))
    largest = sources.orderBy(F.desc("n"), "queued_source").limit(OWN_QUEUES).collect()
    own = spark.createDataFrame([(r[0], i) for i, r in enumerate(largest)], "own_source string, own int")
    shared = (OWN_QUEUES + F.pmod(F.xxhash64("queued_source"), F.lit(SHARED_QUEUES))).cast("int")
    queued = sources.join(F.broadcast(own), F.col("queued_source").eqNullSafe(F.col("own_source")), "left")
    weight = F.col("n").cast("double")
    if mixture is not None:
        weights = spark.createDataFrame([(s, float(w)) for s, w in mixture.items()], "named string, its_weight double")
        queued = queued.join(weights, F.col("queued_source").eqNullSafe(F.col("named")), "left")
        weight = F.coalesce("its_weight", F.lit(float(min(mixture.values()))))
    before = Window.partitionBy("queue").orderBy("queued_source").rowsBetween(Window.unboundedPreceding, -1)
    return (queued.withColumn("queue", F.coalesce("own", shared))
            .select("queued_source", "n", weight.alias("weight"), "queue",
                    F.coalesce(F.sum("n").over(before), F.lit(0)).alias("sources_before")))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens, and ids, put
    together from the at most ``length`` tokens of each sequence's pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens",
                    F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids")))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens in the corpus's own
    proportions of sources: where each piece lies, and a checksum of its ids."""
    pieces = pack(spark, load_table(spark, data_dir, "documents"), tokenizer_path=tokenizer_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")
