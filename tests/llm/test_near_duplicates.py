"""Near-duplicate groups, components and fingerprints against brute force."""

import random

from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tessera.llm.phrases import fingerprints, with_heads, with_next
from tessera.operators.components import connected_components


def shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def brute_force(rows, size, percent=80):
    sets = {i: shingles(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def made_up_corpus(seed=2):
    """Random texts, copies with a few changed words, and chains of such copies."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        texts.append(rng.choices(vocabulary, k=rng.choice([1, 3, 8, 60, 200])))
        for _ in range(rng.choice([0, 0, 1, 4, 12])):
            copy = list(rng.choice(texts[-3:]))
            for _ in range(rng.randint(0, max(1, len(copy) // 14))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    return [(i, " ".join(t)) for i, t in enumerate(texts)] + [
        (1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "ONE"), (1005, "É one"), (1006, "é one")]


def test_groups_equal_brute_force(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n long").repartition(4)
    for size in (2, 5):
        got = {r[0]: tuple(r)[1:] for r in near_duplicates(spark, docs, words=size).collect()}
        assert got == brute_force(rows, size)


def test_notices_of_one_template_link_only_by_a_word_that_they_share(spark):
    """Two adjacent words vary: pairs that share one have 18 of 22 shingles in
    common and link, all others have 17 of 23 and do not."""
    before, after = ([f"{side}{i}" for i in range(n)] for side, n in (("b", 9), ("a", 10)))
    rows = [(i, " ".join([*before, f"x{i // 2}", f"y{i}", *after])) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark, docs, words=2).collect()}
    assert got == {i: group for i, (_, group, _) in brute_force(rows, 2).items()}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "a b c d e f", "y"), (2, "other words here", None),
            (None, "a b c d e f", "z"), (4, None, "n"), (5, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "a b c d e f", "y"), (2, "other words here", None), (None, "a b c d e f", "z"), (4, None, "n"), (5, None, "n")], key=str)


def test_no_documents(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    links = chain + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 8)] + chain[:3]
    got = {r[0]: r[1] for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 130)} | {7: 7}


def test_fingerprints_see_shared_passages_at_any_offset():
    rng = random.Random(1)
    text, other = ("".join(rng.choices("abcdefgh ", k=4000)) for _ in range(2))
    same, shifted, half, different = (
        len(set(a.tolist()) & set(b.tolist())) / 64
        for a, b in [[f[0], g[0]] for f, g in ((fingerprints([text]), fingerprints([t])) for t in (
            text, "xyz" + text, text[:2000] + other[:2000], other))])
    assert same == 1 and shifted > 0.8 and 0.2 < half < 0.8 and different < 0.1


def test_fingerprints_do_not_depend_on_the_texts_parsed_beside():
    rng = random.Random(4)
    texts = ["", "a", "aa", "aaaa", "ab", "日本" * 50] + ["".join(rng.choices("ab ", k=rng.randint(0, 99))) for _ in range(60)]
    together = fingerprints(texts)
    assert all(a.tolist() == fingerprints([t])[0].tolist() for a, t in zip(together, texts))
    assert len(together[0]) == 0 and len(together[1]) == 1


def test_next_row_by_falling_id_crosses_ranges_and_wraps(spark):
    ids = [5, 1023, 1024, 9000, 9001, -3]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids] + [(None, "none")], "doc_id long, text string")
    got = {r["text"]: r["next_text"] for r in with_next(with_heads(docs, ["text"]), ["text"]).collect()}
    order = [f"t{i}" for i in sorted(ids, reverse=True)] + ["none"]
    assert got == dict(zip(order, order[1:] + order[:1]))
