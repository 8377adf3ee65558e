"""Tokenizing, packing and piece counts on small made-up texts."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import BytePairCodec, byte_alphabet, decode_ids, default_tokenizer_path, encode_text
from tessera.llm.packing import RoundRobin, pack, sequences
from tessera.llm.piece_counts import LongestMatchCounter, count_pieces

ODD_TEXTS = [None, "", " ", "\n\n", "a", "it's 12 o'clock", "<|endoftext|>x", "naïve 😀 日本", "\x00\x1c\x85",
             "  two  spaces ", "ab" * 20_000, "word " * 5_000]


@pytest.fixture(scope="module")
def codec():
    with open(default_tokenizer_path(), encoding="utf-8") as f:
        return BytePairCodec(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_codec_gives_the_library_ids_for_random_strings(codec, library):
    parts = ["a", "A", " ", "\t", "é", "ß", "日本", "😀", "'s", "'", "12", "<|endoftext|>", " the", "!!", "\u200d", "ing"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)]
    for text, found in zip(texts, codec.encode(texts)):
        assert found.tolist() == ids(library, text)
        assert codec.decode(found) == text


def test_words_of_every_length_get_the_library_ids(codec, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices("etaoinß", k=size)) for size in (1, 2, 60, 200, 1000, 1025, 3000)]
    for text, found in zip(texts, codec.encode(texts)):
        assert found.tolist() == ids(library, text)


def test_tables_are_made_only_for_texts_that_need_them(library):
    with open(default_tokenizer_path(), encoding="utf-8") as f:
        codec = BytePairCodec(f.read())
    for text, has_tables in [("New words: zyxomat, <|endoftext|> Übelkrähe 12!  ", False), (" " * 1_000_000 + "x", True)]:
        assert codec.encode([text])[0].tolist() == ids(library, text)
        assert ("_ends" in vars(codec)) == has_tables


def test_merges_that_bytes_alone_do_not_tell():
    """In "abc" b and c merge first, so that the merge of ab and c never comes about."""
    letters = {letter: i for i, letter in enumerate(byte_alphabet())}
    spec = {"version": "1.0", "added_tokens": [], "normalizer": None,
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
            "model": {"type": "BPE", "vocab": letters | {"bc": 256, "ab": 257, "abc": 258},
                      "merges": [["b", "c"], ["a", "b"], ["ab", "c"]]}}
    codec, library = BytePairCodec(json.dumps(spec)), Tokenizer.from_str(json.dumps(spec))
    for text in ["abc", "ab c", "xabcab abab", ""]:
        assert codec.encode([text])[0].tolist() == ids(library, text)


def test_columns_round_trip_odd_texts_and_keep_other_columns(spark, library):
    rows = [(i % 3, t, "other") for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids2 string")
    out = df.withColumn("ids", encode_text(spark, "text")).withColumn("back", decode_ids(spark, F.col("ids")))
    got = out.collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["ids"] == ids(library, r["text"]) and r["back"] == (r["text"] or "") and r["ids2"] == "other"
    assert df.limit(0).withColumn("ids", encode_text(spark, "text")).count() == 0


def test_pieces_cover_every_token_once_without_gaps(spark, library):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "x") for i, t in enumerate(ODD_TEXTS * 2)] + [(None, "no id", "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length string").repartition(3)
    out = pack(spark, docs, length=512, unit=64)
    pieces = [r.asDict() for r in out.collect()]
    for i, text, *_ in rows:
        mine = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        expected = [*ids(library, text), 1]
        joined = b"".join(p["ids"] for p in mine)
        assert np.frombuffer(joined, np.int32).tolist() == expected
        at = 0
        for p in mine:
            assert p["start"] == at and p["doc_tokens"] == len(expected) and len(p["ids"]) == 4 * p["length"]
            at += p["length"]
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    last = max(by_sequence)
    assert set(by_sequence) == set(range(last + 1))
    for s, parts in by_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 512 or s == last
    whole = {r["sequence_id"]: r for r in sequences(out).collect()}
    assert len(whole) == last + 1 and all(len(r["ids"]) == 4 * r["n_tokens"] for r in whole.values())


def test_packing_no_documents_gives_no_pieces(spark):
    assert pack(spark, spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_packing_many_sources_shares_queues(spark):
    """A few large sources and 100,000 small ones: every id stays in one place."""
    docs = spark.range(100_300).select(
        F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"),
        F.when(F.col("id") < 300, F.concat(F.lit("big"), F.col("id") % 3)).otherwise(F.col("id").cast("string")).alias("source"))
    pieces = pack(spark, docs).withColumn("at", F.col("sequence_id") * 2048 + F.col("offset"))
    total, first, last, rows = pieces.agg(F.sum("length"), F.min("at"), F.max(F.col("at") + F.col("length")),
                                          F.count_distinct("at") - F.count("*")).first()
    assert (total, first, last, rows) == (100_300 * 5, 0, 100_300 * 5, 0)


def test_round_robin_keeps_to_the_shares_and_is_a_permutation():
    totals, shares = np.array([70_000, 30_000, 5_000]), np.array([2.0, 1.0, 1.0])
    robin = RoundRobin(totals, shares, length=1000, unit=50)
    owner = np.full(totals.sum(), -1)
    for queue, total in enumerate(totals):
        _, start, size, place = robin.pieces(np.array([queue]), np.array([0]), np.array([total]))
        assert start.tolist() == [0, *np.cumsum(size)[:-1]] and size.sum() == total
        for n, p in zip(size, place):
            assert (owner[p:p + n] == -1).all()
            owner[p:p + n] = queue
    assert (owner >= 0).all()
    first = owner[:15_000]  # all three queues still have tokens here
    assert abs((first == 0).mean() - 0.5) < 0.01 and abs((first == 2).mean() - 0.25) < 0.01


def brute_force_pieces(word, vocabulary):
    n = 0
    while word:
        size = max(k for k in range(1, len(word) + 1) if word[:k] in vocabulary)
        word, n = word[size:], n + 1
    return n


def test_automaton_counts_greedy_pieces():
    rng = random.Random(5)
    vocabulary = {bytes([b]) for b in range(256)} | {bytes(rng.choices(b"abc", k=rng.randint(2, 7))) for _ in range(60)}
    counter = LongestMatchCounter(vocabulary)
    for _ in range(3000):
        word = bytes(rng.choices(b"abcd", k=rng.randint(0, 30)))
        assert counter.count(word) == brute_force_pieces(word, vocabulary)


def test_piece_counts_of_odd_texts(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").withColumn("n", count_pieces(spark, "text"))
    got = {r["text"]: r["n"] for r in df.collect()}
    assert got[None] == 0 and got[""] == 0 and got["a"] == 1
    assert got["word " * 5_000] == 5_001  # the last space is a word of its own
    assert len(byte_alphabet()) == 256 and os.path.exists(default_tokenizer_path())


def test_a_batch_is_encoded_in_runs_of_bounded_size(monkeypatch):
    from tessera.llm import bpe

    monkeypatch.setattr(bpe, "LETTERS_AT_ONCE", 10)
    texts = ["one two", None, "three", "", "four five six seven", "eight"]
    runs = bpe.runs_of_texts(texts)
    assert len(runs) > 2 and [i for low, high in runs for i in range(low, high)] == list(range(len(texts)))
    assert bpe.runs_of_texts([]) == []
    with open(bpe.default_tokenizer_path(), encoding="utf-8") as f:
        codec = bpe.codec_of(f.read())
    assert [codec.decode(ids) for ids in codec.encode(texts)] == [text or "" for text in texts]
