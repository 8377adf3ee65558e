"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) cut a text at different
places.  Where both have a token end, the text is cut into groups; the tokens of a
group cover the same bytes.  The shared cuts are found by divide and conquer: each
interval looks for one near its middle, by bisecting the other tokenizer's ends, and
is split there.  An interval without any is a group.  All intervals of a batch of
texts take each step together.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import bound_batches
from tessera.llm.bpe import REMEMBERED_WORDS, codec_of, default_tokenizer_path, runs_of_texts
from tessera.operators.writes import written
from tessera.sources.tables import load_table

TOKENS = "doc_id long, a_ids binary, b_ids binary, a_last binary, b_last binary"
TOKENS_AT_ONCE = 50_000  # that are aligned together, whole texts at least
LINKS_AT_ONCE = 1 << 20  # pairs of tokens that are listed together
BROADCAST_PAIRS = 2_000_000  # counted pairs, of 20 bytes, that may be broadcast

_SPACE = "▁"


def default_piece_model_path() -> str:
    """The SentencePiece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Ids of texts by a SentencePiece model that adds a space in front.

    No piece goes on after a space that follows another character, so texts are cut
    there, and the ids of the parts are remembered.  If the model has such a piece,
    whole texts are encoded.
    """

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.token_bytes = [bytes([int(p[1:-1], 16)]) if self._model.is_byte(i) else p.replace(_SPACE, " ").encode()
                            for i, p in enumerate(pieces)]
        crossing = any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        self._parts = re.compile("(?s).+" if crossing else " +[^ ]*").findall
        self._known: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """Ids of non-empty texts, each given with the space in front; None for a text
        that its tokens do not spell out."""
        parts, known = [self._parts(text) for text in texts], self._known
        new = list(set().union(*parts) - known.keys())
        # a lone space would be lost as an empty text, so it is encoded behind a letter
        found = [ids if part != " " else ids[1:] for part, ids in zip(
            new, self._model.encode([part[1:] or "a " for part in new], num_threads=1))]
        known.update(zip(new, [array("i", ids).tobytes() for ids in found]))
        if self._spelled(chain.from_iterable(found)) != "".join(new).encode():
            known.update((part, None) for part, ids in zip(new, found) if self._spelled(ids) != part.encode())
        out = []
        for its_parts in parts:
            ids = list(map(known.__getitem__, its_parts))
            out.append(None if None in ids else np.frombuffer(b"".join(ids), np.int32))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return out

    def _spelled(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


class TokenPair:
    """Both tokenizers, with the lengths of their tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a, self.b = codec_of(tokenizer_json), PieceEncoder(piece_model)
        self._a_sizes = np.array([len(self.a.token_bytes[i]) for i in range(max(self.a.token_bytes) + 1)])
        self._b_sizes = np.array(list(map(len, self.b.token_bytes)))

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, ...]]:
        """(A's ids, B's ids, where A's tokens end a group, where B's do) of each text,
        all empty if B's tokens do not spell out the text with a space in front.  A's
        always do, as its vocabulary has every byte."""
        out = [(np.empty(0, np.int32),) * 2 + (np.empty(0, bool),) * 2] * len(texts)
        rows = [i for i, text in enumerate(texts) if text]
        spaced = [" " + texts[i] for i in rows]
        both = [(i, a, b) for i, a, b in zip(rows, self.a.encode(spaced), self.b.encode(spaced)) if b is not None]
        at = np.cumsum([len(a) for _, a, _ in both]) // TOKENS_AT_ONCE
        for chunk in np.split(np.arange(len(both)), np.flatnonzero(np.diff(at)) + 1):
            chunk = [both[k] for k in chunk]
            if chunk:
                numbers, *ids = zip(*chunk)
                cuts = shared_ends(np.cumsum(self._a_sizes[np.concatenate(ids[0])]),
                                   np.cumsum(self._b_sizes[np.concatenate(ids[1])]))
                lasts = [np.split(cut, np.cumsum(list(map(len, of)))[:-1]) for cut, of in zip(cuts, ids)]
                for i, *row in zip(numbers, *ids, *lasts):
                    out[i] = tuple(row)
        return out


@lru_cache(maxsize=2)
def pair_of(tokenizer_json: str, piece_model: bytes) -> TokenPair:
    """One pair per Python worker and pair of files."""
    pair = TokenPair(tokenizer_json, piece_model)
    gc.freeze()  # or each collection would walk both vocabularies
    return pair


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of A's and of B's token ends, two rising rows with equal last numbers,
    are ends of both."""
    a_last, b_last = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a_last[-1:], b_last[-1:] = True, True
    # open intervals: the first and last token of each, in A and in B
    open_ = np.array([[0], [len(a_ends) - 1], [0], [len(b_ends) - 1]])
    while open_.size:
        open_ = open_[:, (open_[0] < open_[1]) & (open_[2] < open_[3])]
        halves, reach = [], np.zeros(1, int)
        while open_.size:
            a_first, a_end, b_first, b_end = open_
            tried = ((a_first + a_end) // 2)[:, None] + reach
            inside = (tried >= a_first[:, None]) & (tried < a_end[:, None])
            ends = a_ends[np.where(inside, tried, a_end[:, None])]
            found_at = np.searchsorted(b_ends, ends)
            shared = inside & (b_ends[found_at] == ends)
            nearest, row = shared.argmax(1), np.arange(len(tried))
            hit = shared[row, nearest]
            a_cut, b_cut = tried[row, nearest][hit], found_at[row, nearest][hit]
            a_last[a_cut], b_last[b_cut] = True, True
            halves += [np.array([a_first[hit], a_cut, b_first[hit], b_cut]),
                       np.array([a_cut + 1, a_end[hit], b_cut + 1, b_end[hit]])]
            open_ = open_[:, ~hit & inside.any(1)]
            # look twice as far, on both sides
            further = np.arange(np.abs(reach).max() + 1, 2 * np.abs(reach).max() + 2)
            reach = np.stack([further, -further], 1).ravel()
        open_ = np.concatenate(halves, 1) if halves else open_
        open_ = open_[:, np.argsort(open_[0])] if open_.size else open_
    return a_last, b_last


def align_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                 piece_model_path: str | None = None) -> DataFrame:
    """Encode texts with both tokenizers and align the tokens.

    ``docs`` has doc_id and text; further columns are ignored.  Returns, for each row,
    doc_id, a_ids and b_ids (packed little-endian 32-bit), and a_last and b_last, one
    byte for each token: 1 where it is its group's last.  Texts are encoded with a
    space in front and without special tokens.  Null and empty texts have no tokens,
    nor have those that one of the tokenizers does not keep byte for byte.
    """
    bound_batches(spark)
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as f:
        spec = json.load(f) | {"added_tokens": []}  # their strings are ordinary text
    with open(piece_model_path or default_piece_model_path(), "rb") as f:
        shared = spark.sparkContext.broadcast((json.dumps(spec), f.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pair_of(*shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for low, high in runs_of_texts(texts):
                columns = zip(*pair.align(texts[low:high]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], *[pa.array([x.tobytes() for x in c], pa.binary()) for c in columns]],
                    names=[c.split()[0] for c in TOKENS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, TOKENS)


def links_of(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, text: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, links): how often tokens of a pair of ids, A's in the upper half, lie
    in the same group of a text.  ``a_sizes`` and ``b_sizes`` give the groups' tokens,
    ``text`` the number of the text that each group belongs to."""
    if not len(text):
        return (np.empty(0, np.int64),) * 3
    a_all, b_all = int(a_ids.max()) + 1, int(b_ids.max()) + 1
    keys, links = [], []
    a_from, b_from = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    many, first = a_sizes * b_sizes, text * a_all
    for g in np.flatnonzero(many > LINKS_AT_ONCE):  # long groups repeat their ids
        a, a_n = np.unique(a_ids[a_from[g]:a_from[g] + a_sizes[g]], return_counts=True)
        b, b_n = np.unique(b_ids[b_from[g]:b_from[g] + b_sizes[g]], return_counts=True)
        keys.append(((first[g] + a)[:, None] * b_all + b).ravel())
        links.append((a_n[:, None] * b_n).ravel())
    many[many > LINKS_AT_ONCE] = 0
    parts = np.searchsorted(np.cumsum(many), np.arange(LINKS_AT_ONCE, many.sum() + LINKS_AT_ONCE, LINKS_AT_ONCE))
    for low, high in zip([0, *(parts + 1)], [*(parts + 1)]):
        n = many[low:high]
        group = np.repeat(np.arange(low, low + len(n)), n)
        place = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        in_a = place // b_sizes[group]
        key = (first[group] + a_ids[a_from[group] + in_a]) * b_all + b_ids[b_from[group] + place - in_a * b_sizes[group]]
        both, counts = np.unique(key, return_counts=True)
        keys.append(both)
        links.append(counts)
    both, totals = np.concatenate(keys), np.concatenate(links)
    if len(keys) > 1:
        order = np.argsort(both, kind="stable")
        both, at = np.unique(both[order], return_index=True)
        totals = np.add.reduceat(totals[order], at)
    rest, b = np.divmod(both, b_all)
    number, a = np.divmod(rest, a_all)
    return number, a << 32 | b, totals


def linked_pairs(tokens: DataFrame) -> DataFrame:
    """(row, pair, links) of every aligned text: its pairs of ids and how often each is
    linked.  The texts of a batch are listed together."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a_ids, b_ids, a_last, b_last = (np.frombuffer(b"".join(batch.column(c).to_pylist()), of)
                                            for c, of in enumerate([np.int32, np.int32, np.uint8, np.uint8], 1))
            a_ends, b_ends = np.flatnonzero(a_last), np.flatnonzero(b_last)
            text_ends = np.cumsum(pc.binary_length(batch.column(3)).to_numpy())
            number, both, links = links_of(a_ids, b_ids, np.diff(a_ends, prepend=-1), np.diff(b_ends, prepend=-1),
                                           np.searchsorted(text_ends, a_ends, "right"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column(0).to_numpy()[number]), pa.array(both), pa.array(links)],
                names=["row", "pair", "links"])

    return (tokens.select("row", "a_ids", "b_ids", "a_last", "b_last")
            .mapInArrow(pairs, "row long, pair long, links long"))


def group_digest(a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
    """Hex digest of the groups as text: ids joined by commas, A's and B's by a bar,
    groups by semicolons; empty without tokens."""
    if not len(a_ids):
        return ""
    a_ends, b_ends = (np.flatnonzero(last) + 1 for last in (a_last, b_last))
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = 4 * a_ids + a_last
    codes[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = 4 * b_ids + 2 * b_last
    text = _ids_as_text(1 << int(codes.max() // 4).bit_length())[codes].tobytes().translate(None, b"\0")
    return hashlib.sha256(text[:-1]).hexdigest()


@lru_cache(maxsize=None)  # one for each power of two up to the vocabulary
def _ids_as_text(n: int) -> np.ndarray:
    """Ids below ``n`` as padded text with what follows them: a comma, a bar (at 1 after
    four times the id) or a semicolon (at 2), in eight bytes each."""
    return np.array([f"{i}{after}" for i in range(n) for after in ",|;;"], "S8").view(np.uint64)


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                        piece_model_path: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual the
    correspondences are: a pair of ids counts as often as documents have it linked.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links to the id that is most
    usual for their A id), count_sum (their counts) and groups_sha256.
    """
    tokens = align_tokens(spark, load_table(spark, data_dir, "documents"), tokenizer_path, piece_model_path)
    tokens = written(spark, tokens.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    linked = linked_pairs(tokens)  # listed twice: they take more room than the tokens
    counts = written(spark, linked.groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = counts.groupBy(a_id).agg(F.max("documents").alias("most"))  # as many rows as A has ids
    counts = counts.withColumn("a_id", a_id).join(F.broadcast(most), "a_id").select(
        "pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("is_best"))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = linked.join(counts, "pair").groupBy("row").agg(
        F.sum("links").alias("n_links"), F.sum(F.col("links") * F.col("is_best")).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a_ids, b_ids, a_last, b_last in zip(*(c.to_pylist() for c in batch.columns[2:])):
                a_last, b_last = np.frombuffer(a_last, np.uint8), np.frombuffer(b_last, np.uint8)
                found.append((len(a_last), len(b_last), int(a_last.sum()), group_digest(
                    np.frombuffer(a_ids, np.int32), np.frombuffer(b_ids, np.int32), a_last, b_last)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, zip(*found), types)],
                                             names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])

    each = tokens.select("row", "doc_id", "a_ids", "b_ids", "a_last", "b_last").mapInArrow(
        digests, "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string")
    return each.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256")
