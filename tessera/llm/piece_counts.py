"""Token counts by greedy longest match, without building the tokens.

A word-piece tokenizer cuts a word from the left, each time taking the longest
vocabulary entry that fits.  Matching again from every cut costs a word's length
times the longest entry; an automaton does it in one pass.  Its states are the
prefixes of the vocabulary.  Where a prefix cannot be read any further, its
failure link tells how many pieces are certain by then (they are popped) and which
state holds the rest.  A state needs only that count, not the pieces, and so a
word's length in tokens is a sum of small numbers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import WORD_PATTERN, byte_alphabet, share_tokenizer
from tessera.sources.tables import load_table

REMEMBERED_WORDS = 200_000
_ROOT = 0


class LongestMatchCounter:
    """Counts greedy longest-match pieces of byte strings over a vocabulary that
    holds every single byte, so that any string can be cut."""

    def __init__(self, vocabulary: Iterable[bytes]):
        # The trie: next state by (state << 8 | byte), and the entries' own states.
        self._next: dict[int, int] = {}
        entry, parent, byte_of = {_ROOT: False}, [-1], [0]
        for word in vocabulary:
            state = _ROOT
            for b in word:
                key = state << 8 | b
                if key not in self._next:
                    self._next[key] = len(parent)
                    parent.append(state)
                    byte_of.append(b)
                state = self._next[key]
            entry[state] = True
        if any(not entry.get(self._next.get(b, _ROOT)) for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte")

        # Failure links, shortest states first: (pieces popped, state of the rest).
        depth = [0] * len(parent)
        for s in range(1, len(parent)):
            depth[s] = depth[parent[s]] + 1
        self._popped, self._fail = [0] * len(parent), [_ROOT] * len(parent)
        for s in sorted(range(1, len(parent)), key=depth.__getitem__):
            if entry.get(s):
                self._popped[s] = 1
            else:
                popped, state = self._step(self._popped[parent[s]], self._fail[parent[s]], byte_of[s])
                self._popped[s], self._fail[s] = popped, state

    def _step(self, popped: int, state: int, byte: int) -> tuple[int, int]:
        """Read one byte after a state, popping pieces until it fits."""
        while (after := self._next.get(state << 8 | byte)) is None:
            popped += self._popped[state]
            state = self._fail[state]
        return popped, after

    def count(self, word: bytes) -> int:
        """The number of pieces of one word; an empty word has none."""
        popped, state = 0, _ROOT
        for byte in word:
            popped, state = self._step(popped, state, byte)
        while state != _ROOT:
            popped += self._popped[state]
            state = self._fail[state]
        return popped


class TextCounter(dict):
    """Piece counts of texts; as a table, those of the words seen so far."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        alphabet = byte_alphabet()
        self._pieces = LongestMatchCounter(
            bytes(map(alphabet.__getitem__, t)) for t in json.loads(tokenizer_json)["model"]["vocab"])
        self._split = regex.compile(WORD_PATTERN)

    def __missing__(self, word: str) -> int:
        n = self[word] = self._pieces.count(word.encode())
        return n

    def count(self, text: str) -> int:
        total = sum(map(self.__getitem__, self._split.findall(text)))
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return total


@lru_cache(maxsize=2)
def counter_of(tokenizer_json: str) -> TextCounter:
    """One counter per Python worker and vocabulary."""
    return TextCounter(tokenizer_json)


def count_pieces(spark: SparkSession, text: Column | str, tokenizer_path: str | None = None) -> Column:
    """``bigint`` column: a text's length in greedy longest-match pieces of a
    byte-level vocabulary, word by word.  Null and empty texts count 0; special
    tokens' strings are ordinary text."""
    shared = share_tokenizer(spark, tokenizer_path)

    def count(texts: pa.Array) -> pa.Array:
        counter = counter_of(shared.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def document_piece_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's length in characters and in greedy word pieces."""
    docs = load_table(spark, data_dir, "documents")
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       count_pieces(spark, F.col("text"), tokenizer_path).alias("n_tokens"))
