"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on the characters around
them, each phrase gets a name (a hash of what it holds), and the names are cut
and named again, level by level, until one is left.  Two texts that share a
passage share the names inside it, wherever it stands.

Where to cut follows from deterministic coin tossing.  In a row without equal
neighbours, a symbol's label is the lowest bit in which it differs from its left
neighbour, with that bit's value; neighbours still differ then, and four rounds
bring 64-bit names down to six labels.  Phrases begin at the labels' local
minima, so they have at least two symbols and a bounded number of them.  Runs of
one symbol are a single symbol first.

A fingerprint is the smallest hashes among the phrase names of the second level
and above; two fingerprints estimate the share of phrases that two texts share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import bound_batches
from tessera.llm.shingles import mix
from tessera.sources.tables import load_table

SIZE = 64  # hashes in a fingerprint; the likeness is then good to about 0.06
CHUNK = 1_000_000  # code points parsed together
NEIGHBOURHOOD = 1024  # ids, not rows, that share a task when documents are paired
BROADCAST_RANGES = 1_000_000  # ranges, of 24 bytes each, that may be broadcast

_ONE = np.uint64(1)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def _merge(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for each group of names, by their order and number."""
    at = np.flatnonzero(starts)
    lengths = np.diff(np.append(at, len(names)))
    place = (np.arange(len(names)) - np.repeat(at, lengths)).astype(np.uint64)
    return mix(np.add.reduceat(mix(names + place * _PLACE), at) + lengths.astype(np.uint64))


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels that differ between neighbours, from names that do."""
    labels = names
    for _ in range(4):
        differs = np.empty_like(labels)
        differs[1:] = labels[1:] ^ labels[:-1]
        differs[first] = _ONE
        bit = np.bitwise_count((differs & (~differs + _ONE)) - _ONE).astype(np.uint64)
        labels = (bit << _ONE) | ((labels >> bit) & _ONE)
    return labels


def phrase_names(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text's number, name) of the phrases of the second level and above.  The
    texts are parsed side by side; none affects another.  Empty ones have none."""
    sizes = np.array([len(t) for t in texts])
    names = mix(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + _ONE)
    owner = np.repeat(np.arange(len(texts)), sizes)
    owners, found, level = [], [], 0
    growing = sizes > 0
    while len(names) and growing.any():
        first = np.ones(len(names), bool)
        first[1:] = owner[1:] != owner[:-1]
        new = first.copy()
        new[1:] |= names[1:] != names[:-1]
        names, owner, first = _merge(names, new), owner[new], first[new]

        labels = _labels(names, first)
        starts = first.copy()
        inner = ~first[1:-1] & ~first[2:]
        starts[1:-1] |= inner & (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
        names, owner = _merge(names, starts), owner[starts]
        level += 1
        if level >= 2:
            keep = growing[owner]
            owners.append(owner[keep])
            found.append(names[keep])
            growing = np.bincount(owner, minlength=len(texts)) > 1
    return (np.concatenate(owners), np.concatenate(found)) if found else (np.empty(0, int), np.empty(0, np.uint64))


def fingerprints(texts: list[str], size: int = SIZE) -> list[np.ndarray]:
    """The ``size`` smallest 32-bit hashes of each text's phrase names, rising."""
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        end, chars = at + 1, len(texts[at])
        while end < len(texts) and chars + len(texts[end]) <= CHUNK:
            chars += len(texts[end])
            end += 1
        owner, names = phrase_names(texts[at:end])
        both = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (names >> np.uint64(32)))
        ends = np.searchsorted(both, np.arange(end - at + 1, dtype=np.uint64) << np.uint64(32))
        out += [both[a:min(a + size, b)].astype(np.uint32) for a, b in zip(ends, ends[1:])]
        at = end
    return out


def fingerprint(text: Column | str) -> Column:
    """``array<bigint>`` fingerprint of a text column: equal for equal texts, empty
    for null and empty ones, up to 64 hashes otherwise."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([f.astype(np.int64) for f in fingerprints([t.as_py() or "" for t in texts])],
                        pa.list_(pa.int64()))

    return F.arrow_udf(of, "array<bigint>")(text)


def likeness(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """The estimated share of common phrases of two fingerprints, from 0 to 1: the
    part that both hold of the smallest hashes of their union.  Two empty
    fingerprints are alike, an empty one is unlike any other."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), smallest))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / F.greatest(F.size(smallest), F.lit(1)))


def with_heads(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Cut the rows into ranges of ``NEIGHBOURHOOD`` ids, and add to each range a copy
    of the first row (by falling id) of the next range that has any; the last range
    gets that of the first.  ``span`` names the range, ``is_head`` marks the copies.
    """
    span = F.coalesce(F.floor(F.col("doc_id") / NEIGHBOURHOOD), F.lit(-2 ** 62)).alias("span")
    rows = docs.select("doc_id", *columns, span)
    order = Window.orderBy(F.desc("span"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = docs.select("doc_id", span).groupBy("span").agg(F.max("doc_id").alias("first_id"))
    wanted = firsts.select(  # one small row per range
        F.col("span").alias("of"), "first_id",
        F.coalesce(F.lag("span").over(order), F.last("span").over(everything)).alias("for"))
    if firsts.count() <= BROADCAST_RANGES:
        wanted = F.broadcast(wanted)
    heads = (rows.join(wanted, (F.col("span") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
             .groupBy("for").agg(F.min(F.struct(*columns)).alias("head"))
             .select(F.lit(None).cast("long").alias("doc_id"), "head.*", F.col("for").alias("span")))
    return rows.withColumn("is_head", F.lit(False)).unionByName(heads.withColumn("is_head", F.lit(True)))


def with_next(ranged: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` to rows from ``with_heads``: the value in the row with
    the next smaller doc_id or, for the smallest, in the one with the largest.

    Rows of one id follow each other by their first column; rows without an id come
    last.
    """
    within = Window.partitionBy("span").orderBy("is_head", F.desc_nulls_last("doc_id"), columns[0])
    return (ranged.select("*", *[F.lead(c).over(within).alias(f"next_{c}") for c in columns])
            .where(~F.col("is_head")).drop("is_head", "span"))


def edit_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints tell an edited document from another one.

    The last half of each text is replaced by the start of the next document's;
    the result has the likeness of the document's fingerprint to that of its
    edited text and to that of the next document.
    """
    bound_batches(spark)
    docs = load_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_heads(docs, ["text"]).withColumn("print", fingerprint("text")), ["text", "print"])
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = (pairs.withColumn("n_chars", n.cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half),
                                             F.substring("next_text", F.lit(1), half)))
              .select("doc_id", "n_chars", "edited", "print", "next_print")
              .withColumn("edited_print", fingerprint("edited")))
    as_text = {c: F.concat_ws(" ", F.col(c).cast("array<string>")) for c in ("print", "edited_print")}
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text["print"].alias("fingerprint"), as_text["edited_print"].alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))
