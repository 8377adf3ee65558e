"""Ranked search against scoring every document for every query."""

import math
import random
import re

import numpy as np

from tessera.llm import lexical_index
from tessera.llm.lexical_index import Quadtree, benchmark_matches, build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, queries, top):
    words = {d: terms(t) for d, t in docs}
    n = sum(bool(w) for w in words.values())
    total = sum(map(len, words.values()))
    out = []
    for q, text in enumerate(queries):
        scores = {}
        for t in terms(text):
            holders = sum(t in w for w in words.values())
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1)))
            for d, w in words.items():
                if t in w:
                    length, times = 75 + 25 * len(w) * n // total, w.count(t)
                    scores[d] = scores.get(d, 0) + weight * (10**9 * times // (1000 * times + 12 * length))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:top]
        out += [(q, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return out


def made_up_texts(n, seed):
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "aBcÉñ日" for b in range(40)]
    return [" -".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=rng.randint(0, 60)))
            for _ in range(n)]


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_index, "BLOCK_DOCS", 100)
    monkeypatch.setattr(lexical_index, "BEAM", 5)
    texts = made_up_texts(700, 1)
    docs = list(enumerate([None, "", "  ", *texts, *texts[:30]], -20))  # copies tie
    queries = [*made_up_texts(70, 2), None, "", "unheardof", texts[3], "B1 b1 B1"]
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs] + [(None, "b1", 0)], "doc_id long, text string, rank int")
    index = build_index(spark, frame.repartition(3)).cache()
    assert sorted(map(tuple, search(index, queries, 7).collect())) == brute_force(docs, queries, 7)


def test_nothing_to_search(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "a b"), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert benchmark_matches(spark, scratch).collect() == []


def test_items_in_several_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(lexical_index, "QUERIES_AT_ONCE", 3)
    texts = made_up_texts(50, 5)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(enumerate(texts[:9])), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = sorted(map(tuple, benchmark_matches(spark, scratch, top=4).collect()))
    assert got == brute_force(list(enumerate(texts)), texts[:9], 4)


def test_quadtree_survives_packing():
    rng = np.random.default_rng(1)
    for side in (1, 2, 9, 200):
        cells = np.unique(rng.integers(0, side * side, 3 * side))
        tree = Quadtree.build(cells // side, cells % side, rng.integers(0, 1 << 20, len(cells)))
        again = Quadtree.unpack(*tree.packed())
        assert all(map(np.array_equal, tree.greatest, again.greatest))
        assert all(map(np.array_equal, tree.first, again.first))
