"""Repeated passages against a plain search, and the suffix order below it."""

import random

import numpy as np
import pytest

from tessera.llm import repeated_passages
from tessera.llm.repeated_passages import without_repeats
from tessera.llm.suffixes import suffix_order


def brute_force(rows, length):
    """doc_id -> (n_bytes, n_removed, n_spans, kept), reading all texts in order of id."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    return out


def made_up_corpus(seed):
    """Random texts that share passages, copies with edits, runs of one letter."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [text(rng.randint(35, 150)) for _ in range(12)]
    texts = [None, "", "short", "x" * 400, "ab" * 150, "x" * 130]
    for _ in range(60):
        texts.append("".join(rng.choice([text(rng.randint(0, 60)), rng.choice(passages)]) for _ in range(6)))
    for t in rng.sample(texts[6:], 25):
        at = rng.randrange(len(t) + 1)
        texts.append(rng.choice([t, t[:at] + "!" + t[at:], t[at:] + t[:at]]))
    rng.shuffle(texts)
    ids = rng.sample(range(-1000, 1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("crowded, together", [(5_000, 2 << 20), (1, 500)])
def test_equals_plain_search(spark, monkeypatch, crowded, together):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "SORTED_TOGETHER", together)
    rows = made_up_corpus(crowded)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, start string, n int")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in without_repeats(spark, docs, length=50).collect()}
    assert got == brute_force(rows, 50)


def test_rows_without_a_clear_order_stay_whole(spark):
    rows = [(None, "a" * 120), (None, "a" * 120), (1, "b" * 100), (1, "c" * 120), (2, "b" * 100), (3, "b" * 100)]
    left = without_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in left) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 0), (3, 100)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(spark, empty).collect() == []


def test_long_texts_are_read_in_chunks(spark, monkeypatch):
    rng = random.Random(4)
    text = "".join(rng.choices("abcdefgh", k=300_000))
    rows = [(1, text), (2, "zz" + text[100:]), (3, text[-5000:])]
    got = {r["doc_id"]: r["n_removed"] for r in
           without_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 299_900, 3: 5000}


def test_suffix_order():
    rng = np.random.default_rng(3)
    for _ in range(500):
        symbols = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        assert suffix_order(symbols, 1000).tolist() == sorted(range(len(symbols)), key=lambda i: tuple(symbols[i:]))
        depth = int(rng.integers(1, 12))
        order = suffix_order(symbols, depth).tolist()
        beginnings = [tuple(symbols[i:i + depth]) for i in order]
        assert beginnings == sorted(beginnings) and sorted(order) == list(range(len(symbols)))
