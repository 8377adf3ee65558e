"""Byte-pair encoding and decoding of text columns with a given tokenizer file.

tiktoken encodes nearly all texts.  It joins the two neighbours whose bytes make up
the token with the lowest id.  The file's merges do the same if ids rise with them
and tokens that never come about are left out.  Other tokenizers, and texts with more
white space in a row than tiktoken can cut into words, take a slower way.

There, words (the pieces that the tokenizer's split pattern cuts a text into) are
encoded by dynamic programming over prefixes.  Every prefix of a word has
exactly one byte-pair encoding, so it is enough to store the last token of
each prefix.  An automaton over the vocabulary lists the tokens that end at a
position; the one whose neighbour on the left (the last token of the prefix
before it) would not have merged with it is the last token there.  Following
the stored tokens back from the end gives the ids, in time linear in the
word's length.

All new words of a batch of texts take each step together, as numpy arrays.
Words repeat a lot, so each Python worker keeps the ids of the words it has
seen in a table of bounded size.
"""

from __future__ import annotations

import gc
import json
import os
from array import array
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import bound_batches
from tessera.sources.tables import load_table

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

REMEMBERED_WORDS = 200_000  # words whose ids a worker keeps from batch to batch
PAIR_SLOTS = 1 << 19        # a power of two; each remembers one pair of tokens
LONG_WORD = 1024            # bytes from which a word is encoded by itself
LETTERS_AT_ONCE = 1 << 20   # in texts that are cut into words together, whole texts at least
BLOCK_CELLS = 1 << 19       # bytes of words, with padding, that take their steps together

# A space after other white space can belong to a run that is cut elsewhere.
_SPACES_IN_A_ROW = [chr(i) + " " for i in range(0x3001) if regex.match(r"\s", chr(i))]
_NEVER = 1 << 60


def default_tokenizer_path() -> str:
    """The byte-level tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes:
    printable Latin-1 stands for itself, the rest follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def runs_of_texts(texts: list[str | None]) -> list[tuple[int, int]]:
    """Where to cut a batch, so that the words of one run at a time are held in memory."""
    at = np.cumsum([len(text or "") for text in texts]) // LETTERS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(texts)]
    return list(zip(cuts, cuts[1:])) if texts else []


class BytePairDecoder:
    """The bytes of each token of one byte-level BPE tokenizer file (JSON)."""

    def __init__(self, tokenizer_json: str):
        self._load(json.loads(tokenizer_json))

    def _load(self, spec: dict) -> None:
        if (spec["model"]["type"] != "BPE" or spec["normalizer"]
                or spec["pre_tokenizer"]["type"] != "ByteLevel"):
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        alphabet = byte_alphabet()
        self.token_bytes = {i: bytes(map(alphabet.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode(errors="replace")


class TokenEnds:
    """An automaton that reads bytes and tells which tokens end at each.

    Its states are the beginnings of tokens; after any bytes, it is in the
    longest one that they end with.  ``longest[state]`` is the state of the
    longest token that ends there, ``shorter[state]`` that of the next one, and
    0 stands for none.
    """

    def __init__(self, token_bytes: dict[int, bytes]):
        beginnings = sorted({data[:n] for data in token_bytes.values() for n in range(len(data) + 1)} | {b""},
                            key=lambda data: (len(data), data))
        state_of = {data: state for state, data in enumerate(beginnings)}
        follow: dict[int, list[tuple[int, int]]] = {}
        for data in beginnings[1:]:
            follow.setdefault(state_of[data[:-1]], []).append((data[-1], state_of[data]))
        self.token, self.length = np.zeros((2, len(beginnings)), np.int32)
        for token, data in token_bytes.items():
            self.token[state_of[data]], self.length[state_of[data]] = token, len(data)

        # A state's row of next states starts as that of its longest proper ending
        # that is a state too; one that no token goes on from shares that row.
        ending, row_of, longest, shorter = ([0] * len(beginnings) for _ in range(4))
        self.next = np.zeros((len(follow) + 1, 256), np.int32)
        rows = 1
        for state, has_token in enumerate(self.length.tolist()):
            shorter[state] = longest[ending[state]]
            longest[state] = state if has_token else shorter[state]
            row_of[state] = row_of[ending[state]]
            if state in follow:
                self.next[rows] = self.next[row_of[state]]
                row_of[state] = rows
                for byte, longer in follow[state]:
                    ending[longer] = int(self.next[rows, byte])
                    self.next[rows, byte] = longer
                rows += 1
        self.longest, self.shorter, self.row = (np.array(x, np.int32) for x in (longest, shorter, row_of))

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The states after one more byte each."""
        return self.next[self.row[states], data]


class BytePairCodec(BytePairDecoder):
    """A decoder that can encode as well.  The automaton over the vocabulary and the
    table of pairs are made once a text needs them."""

    def _load(self, spec: dict) -> None:
        super()._load(spec)
        vocab = spec["model"]["vocab"]
        self._special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self._words = regex.compile(WORD_PATTERN).findall

        # The two tokens that each token is merged from, and the rank of that merge; -1
        # for single bytes.  Packed, as every worker holds them.
        self._merge_rank: dict[int, int] = {}
        self._left, self._right, self._made_at = (array("i", [-1]) * (max(vocab.values()) + 1) for _ in range(3))
        for rank, (left, right) in enumerate(
                m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]):
            token = vocab[left + right]
            self._merge_rank[vocab[left] << 32 | vocab[right]] = rank
            if self._left[token] < 0:
                self._left[token], self._right[token], self._made_at[token] = vocab[left], vocab[right], rank

        self._tokens = self._tokens_that_come_about(vocab.values())
        self._known: dict[str | tuple[str], bytes] = self._special_ids()
        self._by_bytes = self._encoding_by_bytes()

    @cached_property
    def _ends(self) -> TokenEnds:
        return TokenEnds({t: self.token_bytes[t] for t in self._tokens})

    @cached_property
    def _pairs(self) -> np.ndarray:
        return np.full(PAIR_SLOTS, -1, np.int64)

    @cached_property
    def _pairs_apart(self) -> np.ndarray:
        return np.zeros(PAIR_SLOTS, bool)

    def _tokens_that_come_about(self, tokens: Iterable[int]) -> array:
        """Single bytes, then merged tokens in the order of their merges.  Those are left
        out whose bytes, standing alone, do not become their two parts: something else
        always joins these first."""
        found = dict.fromkeys(t for t in tokens if len(self.token_bytes[t]) == 1)
        for t in sorted((t for t in tokens if self._made_at[t] >= 0), key=self._made_at.__getitem__):
            left, right = self._left[t], self._right[t]
            if left in found and right in found and self.stay_apart(left, right, self._made_at[t]):
                found[t] = None
        return array("i", found)

    def _encoding_by_bytes(self) -> tiktoken.Encoding | None:
        """tiktoken's encoder, or None if ids do not rise with the merges or a byte is no token."""
        merged = self._tokens[256:]
        if (sum(len(self.token_bytes[t]) == 1 for t in self._tokens) < 256 or list(merged) != sorted(merged)
                or len(self._merge_rank) > sum(at >= 0 for at in self._made_at)):
            return None
        return tiktoken.Encoding("by bytes", pat_str=WORD_PATTERN, special_tokens=self.special,
                                 mergeable_ranks={self.token_bytes[t]: t for t in self._tokens})

    def stay_apart(self, left: int, right: int, before: int = _NEVER) -> bool:
        """True if byte-pair merging leaves these two tokens, side by side, as
        they are: no merge across their border comes before both edge pieces
        are used up.  Equal pairs merge from the left, hence the <=.  Only merges
        that rank ``before`` the given one count."""
        rank_of, made_at = self._merge_rank.get, self._made_at
        a, a_used = left, before
        while a >= 0:
            b, b_used = right, before
            while b >= 0:
                rank = rank_of(a << 32 | b)
                if rank is not None and rank < a_used and rank <= b_used:
                    return False
                b_used, b = made_at[b], self._left[b]
            a_used, a = made_at[a], self._right[a]
        return True

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``stay_apart`` for many pairs, most of which have been seen before."""
        pairs = left.astype(np.int64) << 32 | right
        slots = (pairs * 0x9E3779B97F4A7C1 >> 40) & PAIR_SLOTS - 1
        apart = self._pairs_apart[slots]
        new = np.flatnonzero(self._pairs[slots] != pairs)
        if len(new):
            distinct, first, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            answers = np.array([self.stay_apart(p >> 32, p & 0xFFFFFFFF) for p in distinct.tolist()])
            apart[new] = answers[which]
            # of pairs that claim the same slot, one gets it with its own answer
            slots, one = np.unique(slots[new[first]], return_index=True)
            self._pairs[slots], self._pairs_apart[slots] = distinct[one], answers[one]
        return apart

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as packed 32-bit integers."""
        data = [word.encode() for word in words]
        order = sorted(range(len(data)), key=lambda i: len(data[i]), reverse=True)
        packed, at = [b""] * len(data), 0
        while at < len(order) and len(data[order[at]]) > LONG_WORD:
            packed[order[at]] = self._encode_long(data[order[at]])
            at += 1
        while at < len(order):
            block = order[at:at + max(1, BLOCK_CELLS // max(1, len(data[order[at]])))]
            for i, ids in zip(block, self._encode_block([data[i] for i in block])):
                packed[i] = ids
            at += len(block)
        return packed

    def _encode_long(self, word: bytes) -> bytes:
        """The same for a single word, where steps in plain Python take less time."""
        ends, state = self._ends, 0
        token, length, longest, shorter = map(memoryview, (ends.token, ends.length, ends.longest, ends.shorter))
        rows, row_of = memoryview(ends.next), memoryview(ends.row)
        apart = lru_cache(PAIR_SLOTS)(self.stay_apart)
        last = array("i", bytes(4 * len(word) + 4))
        for end, byte in enumerate(word, 1):
            state = rows[row_of[state], byte]
            match = longest[state]
            while (before := last[end - length[match]]) and not apart(token[before], token[match]):
                match = shorter[match]
            last[end] = match
        ids, end = array("i"), len(word)
        while end:
            ids.append(token[last[end]])
            end -= length[last[end]]
        return ids[::-1].tobytes()

    def _encode_block(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that come in falling order of length, by the last token of
        each of their prefixes."""
        n, size, ends = len(words), len(words[0]), self._ends
        lengths = np.array([len(w) for w in words])
        text = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(n, size).T
        last = np.zeros((size + 1, n), np.int32)  # by prefix length: the state of its last token
        states = np.zeros(n, np.int32)
        going = np.searchsorted(-lengths, -np.arange(size), "left")  # words longer than this
        for end in range(1, size + 1):
            states = ends.step(states[:going[end - 1]], text[end - 1, :going[end - 1]])
            match, open_words = ends.longest[states], np.arange(len(states))
            while len(open_words):
                before = last[end - ends.length[match], open_words]
                fits = before == 0  # the token begins the word
                inside = np.flatnonzero(~fits)
                fits[inside] = self._apart(ends.token[before[inside]], ends.token[match[inside]])
                last[end, open_words[fits]] = match[fits]
                match, open_words = ends.shorter[match[~fits]], open_words[~fits]

        ids, used = np.zeros((n, size), np.int32), np.zeros((n, size), bool)
        open_words, end = np.flatnonzero(lengths), lengths[lengths > 0]
        while len(open_words):
            match = last[end, open_words]
            ids[open_words, end - 1], used[open_words, end - 1] = ends.token[match], True
            end = end - ends.length[match]
            open_words, end = open_words[end > 0], end[end > 0]
        packed = ids[used].tobytes()
        cuts = [0, *(4 * np.cumsum(used.sum(1))).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def _parts(self, text: str) -> list[str | tuple[str]]:
        """Cut a text into parts that can be encoded one by one: at every space, which
        always begins a word except in a run of white space, and at special tokens.  A
        part is given without the space in front, or in a tuple if it has none."""
        if any(s in text for s in self.special):
            pieces = self._special_split.split(text)
            return [p for piece in pieces for p in ([(piece,)] if piece in self.special else self._parts(piece))]
        if any(row in text for row in _SPACES_IN_A_ROW):
            return [(word,) for word in self._words(text)]
        parts: list = text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def _learn(self, parts: set[str | tuple[str]]) -> None:
        """Work out the ids of parts of texts, each a word or several without a space."""
        known = self._known
        several = {part: self._words(part[0] if type(part) is tuple else " " + part)
                   for part in parts if type(part) is tuple or not part.isalpha()}
        words = {word[1:] if word[:1] == " " else (word,) for word in chain.from_iterable(several.values())}
        words |= parts - several.keys()
        words = list(words - known.keys())
        known.update(zip(words, self.encode_words([w[0] if type(w) is tuple else " " + w for w in words])))
        for part, its_words in several.items():
            if part not in known:
                known[part] = b"".join([known[w[1:] if w[:1] == " " else (w,)] for w in its_words])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; a special token's string becomes its id."""
        ids = [self._ids_by_bytes(text or "") for text in texts]
        rest = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(rest, self._encode_by_words([texts[i] for i in rest])):
            ids[i] = found
        return ids

    def _ids_by_bytes(self, text: str) -> np.ndarray | None:
        """Ids of a text by tiktoken, or None if that cannot be had."""
        if self._by_bytes is None:
            return None
        try:
            return self._by_bytes.encode_to_numpy(text, allowed_special="all").view(np.int32)
        except ValueError:  # too much white space in a row
            return None

    def _encode_by_words(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts by the tables of this codec."""
        ids: list[np.ndarray] = []
        gc.disable()  # nothing made here refers to itself, and each collection would walk all tables
        try:
            for low, high in runs_of_texts(texts):
                ids += self._encode_some(texts[low:high])
        finally:
            gc.enable()
        return ids

    def _encode_some(self, texts: list[str | None]) -> list[np.ndarray]:
        parts = [self._parts(text or "") for text in texts]
        self._learn({part for part in set().union(*parts) if part not in self._known})
        ids = [np.frombuffer(b"".join(map(self._known.__getitem__, p)), np.int32) for p in parts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known = self._special_ids()
        return ids

    def _special_ids(self) -> dict[str, bytes]:
        return {(text,): np.int32(token).tobytes() for text, token in self.special.items()}


@lru_cache(maxsize=2)
def codec_of(tokenizer_json: str) -> BytePairCodec:
    """One codec per Python worker and tokenizer."""
    return BytePairCodec(tokenizer_json)


@lru_cache(maxsize=2)
def decoder_of(tokenizer_json: str) -> BytePairDecoder:
    """One decoder per Python worker and tokenizer; Spark decodes in other workers
    than it encodes in."""
    return BytePairDecoder(tokenizer_json)


def share_tokenizer(spark: SparkSession, tokenizer_path: str | None):
    """Send the tokenizer file (a few MB) to the workers once; it has to be
    readable on the driver only."""
    bound_batches(spark)
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def int_lists(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow list<int> column from one array per row."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32, copy=False)))


def encode_text(spark: SparkSession, text: Column | str, tokenizer_path: str | None = None) -> Column:
    """``array<int>`` column of the ids of a text column.

    Null and empty texts give an empty array.  Ids equal those of the
    ``tokenizers`` library for the same file with ``add_special_tokens=False``
    and neither truncation nor padding.
    """
    shared = share_tokenizer(spark, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return int_lists(codec_of(shared.value).encode(texts.to_pylist()))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(spark: SparkSession, ids: Column | str, tokenizer_path: str | None = None) -> Column:
    """Text column decoded from an ``array<int>`` column of ids, special tokens
    included.  A null array gives an empty text; an unknown id is an error."""
    shared = share_tokenizer(spark, tokenizer_path)

    def decode(lists: pa.Array) -> pa.Array:
        decoder = decoder_of(shared.value)
        values = lists.values.to_numpy(zero_copy_only=False)
        ends = lists.offsets.to_numpy()
        return pa.array([decoder.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return F.arrow_udf(decode, "string")(F.coalesce(ids, F.array().cast("array<int>")))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report both by digest.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text) and round_trip (the decoded text is
    the document's).  Rows are independent: repeated and null ids stay.
    """
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = docs.withColumn("ids", encode_text(spark, "text", tokenizer_path))
    decoded = ids.withColumn("decoded", decode_ids(spark, F.col("ids"), tokenizer_path))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.col("text")).alias("round_trip"))
