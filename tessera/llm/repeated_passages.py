"""Removal of passages that stand earlier in the corpus already.

A byte goes if some string of ``length`` bytes that covers it also starts earlier, in
an earlier document or further up in the same one.  Sorted suffixes bring equal
strings together, but only few of a corpus's suffixes can have an equal, so the
others are left out first:

1. The starts of strings of ``length`` bytes are cut into runs.  The strings of a run
   share an anchor, the 32 bytes within them whose hash is least, so equal strings lie
   in runs with equal anchors, however the texts around them differ.
2. Anchors are counted.  Where one occurs in equal runs only, all but the first go.
3. Where it occurs in different runs, one of each kind is sorted: the suffixes of all
   runs that meet in a task, by difference cover (``tessera.llm.suffixes``).  Neighbours
   with equal beginnings are repeats.

A run belongs to one task by its anchor.  One that very many different runs share is
cut further by other anchors, so that no task has to hold all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import bound_batches
from tessera.llm.shingles import mix
from tessera.llm.suffixes import suffix_order
from tessera.operators.writes import written
from tessera.sources.tables import load_table

LENGTH = 100
ANCHOR = 32                # bytes; a power of two
CHUNK = 1 << 18            # bytes whose anchors are found together
SORTED_TOGETHER = 2 << 20  # bytes of runs that a task sorts at a time, about
CROWDED = 5_000            # different runs of one anchor from which it is cut further

RUNS = "doc_id long, start long, n int, anchor long, content long, again boolean"
PIECES = "anchor long, doc_id long, start long, n int, bytes binary"
SPANS = "doc_id long, start long, stop long"

_BYTE = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(20)


def anchored_runs(data: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(start, anchor) of the runs into which the strings of ``length`` bytes of a
    text are cut.  Runs can also end where a chunk does; that only makes more of them."""
    starts, anchors = [], []
    for at in range(0, len(data) - length + 1, CHUNK):
        hashes, size = _BYTE[data[at:at + CHUNK + length - 1]] + np.uint64(seed), 1
        while size < ANCHOR:
            hashes = mix(hashes[:-size] * _MULTIPLY + hashes[size:])
            size *= 2
        # the least hash in reach of each start, and of equal ones the first
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        reach, size = length - ANCHOR + 1, 1
        while size < reach:
            step = min(size, reach - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        starts.append(first + at)
        anchors.append(hashes[place[first]])
    return (np.concatenate(starts), np.concatenate(anchors)) if starts else (np.empty(0, int), np.empty(0, np.uint64))


def runs_of(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every document: their place, number of starts, anchor, a hash of all
    they cover, and whether the document holds the same run further up."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            joined, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
            begins = np.append(0, ends[:-1])
            start, anchor = anchored_runs(np.frombuffer(joined, np.uint8), length)
            stop = np.append(start[1:], max(0, len(joined) - length + 1))
            # cut the runs at the documents' ends, beyond which no string reaches
            row = np.searchsorted(ends, start, "right")
            last = np.searchsorted(ends, stop - 1, "right")
            rows = np.repeat(np.arange(len(start)), last - row + 1)
            owner = row[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows)
            start = np.maximum(start[rows], begins[owner])
            stop = np.minimum(stop[rows], ends[owner] - length + 1)
            real = start < stop
            start, stop, owner, anchor = start[real], stop[real], owner[real], anchor[rows[real]]

            content = np.fromiter(map(xxhash.xxh3_64_intdigest, [
                joined[a:b] for a, b in zip(start.tolist(), (stop + length - 1).tolist())]), np.uint64, len(start))
            again = np.ones(len(start), bool)
            again[np.unique(mix(mix(anchor * _MULTIPLY + content) + owner.astype(np.uint64)), return_index=True)[1]] = False
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(start - begins[owner]),
                 pa.array((stop - start).astype(np.int32)), pa.array(anchor.view(np.int64)),
                 pa.array(content.view(np.int64)), pa.array(again)],
                names=[c.split()[0] for c in RUNS.split(", ")])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(runs, RUNS)


def _cut_out(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes that these runs cover.  Those of a crowded anchor are cut further, at
    the borders of three other kinds of runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                for run in wanted:
                    start, n, anchor = run["start"], run["n"], run["anchor"]
                    covered = text[start:start + n + length - 1]
                    if not run["crowded"]:
                        rows.append((anchor, doc_id, start, n, covered))
                        continue
                    kinds = [anchored_runs(np.frombuffer(covered, np.uint8), length, seed) for seed in (1, 2, 3)]
                    firsts = np.unique(np.concatenate([first for first, _ in kinds]))
                    keys = np.full(len(firsts), np.int64(anchor).view(np.uint64))
                    for first, anchors in kinds:
                        keys = mix(keys * _MULTIPLY + anchors[np.searchsorted(first, firsts, "right") - 1])
                    for a, b, key in zip(firsts.tolist(), [*firsts[1:].tolist(), n], keys.view(np.int64).tolist()):
                        rows.append((key, doc_id, start + a, b - a, covered[a:b + length - 1]))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=[c.split()[0] for c in PIECES.split(", ")])

    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor", "crowded")).alias("runs"))
    return (docs.join(wanted, "doc_id").select("doc_id", F.col("text").cast("binary"), "runs")
            .mapInArrow(cut, PIECES))


def repeated_starts(pieces: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """(doc_id, first, last + 1) for the starts of strings in these runs, each given as
    (doc_id, start, number of starts, bytes), that also stand earlier in one of them."""
    pieces = sorted(pieces)
    begins = np.cumsum([0] + [len(p[3]) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(p[3] for p in pieces) + bytes(length + 8), np.uint8)
    counts = np.array([p[2] for p in pieces])
    is_start = np.zeros(len(text) + 1, np.int8)
    is_start[begins[:-1]] += 1
    is_start[begins[:-1] + counts] -= 1
    is_start = np.cumsum(is_start[:-1]).astype(bool)

    order = suffix_order(text[:begins[-1]].astype(np.int64) + 1, length)
    order = order[is_start[order]]
    words = np.lib.stride_tricks.sliding_window_view(text, 8).view(np.uint64)[:, 0] if len(text) else text
    equal = np.ones(max(0, len(order) - 1), bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        open_pairs = np.flatnonzero(equal)
        equal[open_pairs] = words[order[open_pairs] + at] == words[order[open_pairs + 1] + at]
    groups = np.flatnonzero(np.append(True, ~equal))
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    repeats = np.sort(order[order != first])

    piece = np.searchsorted(begins, repeats, "right") - 1
    new = np.ones(len(repeats), bool)
    new[1:] = (np.diff(repeats) > 1) | (np.diff(piece) > 0)
    at = np.flatnonzero(new)
    lengths = np.diff(np.append(at, len(repeats)))
    return [(pieces[p][0], pieces[p][1] + s, pieces[p][1] + s + n)
            for p, s, n in zip(piece[at].tolist(), (repeats - begins[piece])[at].tolist(), lengths.tolist())]


def _repeats_among(pieces: DataFrame, length: int, tasks: int) -> DataFrame:
    """The repeated starts of runs, which meet by their anchors."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def judged() -> pa.RecordBatch:
            columns = list(zip(*repeated_starts([p[1:] for p in held], length))) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              names=["doc_id", "start", "stop"])

        for batch in batches:  # rows come by anchor, whose runs stay together
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORTED_TOGETHER and row[0] != held[-1][0]:
                    yield judged()
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield judged()

    return (pieces.repartition(tasks, "anchor").sortWithinPartitions("anchor").mapInArrow(sort, SPANS))


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, stop) of the starts of all strings of ``length`` bytes that
    occur earlier, by doc_id and place.  Spans do not overlap, but can touch."""
    runs = written(spark, runs_of(docs, length), "runs")
    once = runs.where("NOT again")
    anchors = once.groupBy("anchor").agg(
        F.count("*").alias("runs"), (F.min("content") != F.max("content")).alias("differ")).where("runs > 1")
    found = written(spark, once.join(anchors, "anchor"), "runs-with-company")
    firsts = written(spark, found.groupBy("anchor", "content").agg(F.min("doc_id").alias("first")), "first-runs")
    placed = found.join(firsts, ["anchor", "content"])
    kinds = (placed.where("differ AND doc_id = first")
             .select("doc_id", "start", "n", "anchor", (F.col("runs") > CROWDED).alias("crowded")))
    pieces = written(spark, _cut_out(docs, kinds, length), "run-bytes")
    size = pieces.agg(F.sum(F.length("bytes"))).first()[0] or 0
    tasks = 1 + size // SORTED_TOGETHER
    whole = runs.where("again").select("doc_id", "start", "n").unionByName(
        placed.where("doc_id > first").select("doc_id", "start", "n"))
    return whole.select("doc_id", "start", (F.col("start") + F.col("n")).alias("stop")).unionByName(
        _repeats_among(pieces, length, tasks))


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` (doc_id and text; further columns are ignored) without the
    bytes that a string of ``length`` bytes covers which also starts earlier, in a
    document with a smaller id or further up in the same one.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept, the bytes
    that are left; a cut can fall inside a character.  A null text counts as empty.
    Rows without an id or with an id that other rows have too stay whole, and no other
    row loses anything to them, as nothing tells which of them comes first.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be at least {ANCHOR + 8}")
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    unclear = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    judged = docs.where("doc_id IS NOT NULL").join(unclear, "doc_id", "left_anti")
    spans = repeated_spans(spark, judged, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, n_spans, kept = [], [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, parts, end, stretches = text or b"", [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in starts or []):
                    if start > end or not stretches:
                        parts.append(text[end:start])
                        stretches += 1
                    end = max(end, stop + length - 1)
                kept.append(b"".join(parts) + text[end:])
                removed.append(len(text) - len(kept[-1]))
                n_spans.append(stretches)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r + len(k) for r, k in zip(removed, kept)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(spans, "doc_id", "left").select("doc_id", F.col("text").cast("binary"), "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when passages of 100 bytes and more stay only
    where they first occur, by digest."""
    left = without_repeats(spark, load_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
