"""Chat windows, quality rules and shard placement on made-up rows."""

import collections
import random
import re

import pytest

from tessera.llm.chat import chat_windows, conversation_digests, read_turns
from tessera.llm.rules import cheapest_order, first_broken_rule, some_rows, standard_rules, with_counts
from tessera.llm.sharding import place, shard_table

# Made-up chat turns; some texts imitate the template's own control strings.
TEXTS = ["hi", "", None, "</turn>", "<turn user>x</turn>", "\\", "\\\\<", "a\nb > c", "\\</turn\\>", "long " * 300, "😀 日本"]


def made_up_turns(seed=1):
    rng = random.Random(seed)
    rows = []
    for conv in [*range(30), None]:
        rows += [(conv, 0, "system", rng.choice(TEXTS), 1)] * (rng.random() < 0.5)
        rows += [(conv, i, rng.choice(["user", "assistant", "assistant", None, "a>b"]), rng.choice(TEXTS), 1)
                 for i in range(1, rng.randint(2, 40))]
    return rows + [(0, 3, "user", "twice", 1)] * 2


def in_order(rows):
    by = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by[conv].append((turn, (role is not None, role or ""), (text is not None, text or "")))
    return {c: [(r[1], t[1]) for _, r, t in sorted(v)] for c, v in by.items()}


def test_windows_read_back_to_the_turns_and_train_on_each_answer_once(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int").repartition(3)
    windows = chat_windows(turns, budget=200, history=50)
    expected = in_order(rows)
    got = {r["conv_id"]: r for r in read_turns(windows).collect()}
    assert got.keys() == expected.keys()
    for conv, said in expected.items():
        assert [tuple(t) for t in got[conv]["turns"]] == said
        assert got[conv]["targets"] == [text for role, text in said if role == "assistant"]
    parts = windows.collect()
    assert any(w["n_repeated"] for w in parts)
    for w in parts:
        assert w["n_tokens"] <= 200 or any(len(t) > 300 for t in w["formatted"].split("</turn>"))
        first = expected[w["conv_id"]][0]
        assert first[0] != "system" or w["formatted"].startswith("<turn system>")


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(turns).count() == 0


def brute_force_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered = collections.Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a", "a b c d e f g h", "a " * 9, "a " * 3000, "x\nx\n\nx\u00a0\n", "😀 #*| <b>"]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "\t"], [5, 3, 1, 1], k=rng.randint(0, 80))) for _ in range(150)]
    df = spark.createDataFrame([(t, "mine") for t in texts], "text string, words string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in with_counts(df).collect():
        assert tuple(r[n] for n in names) == brute_force_counts(r["text"]), r["text"]
        assert r["words"] == "mine"


def test_the_order_of_rules_does_not_change_who_passes(spark):
    plain = "The quick brown fox jumps over the lazy dog while nobody looks at it today"
    texts = [None, "", plain, plain.upper(), plain.replace(" ", "### "), plain.replace(" ", "!! "), "same line\n" * 30, "12345 " * 40]
    df = with_counts(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rules = standard_rules()
    order = cheapest_order(df, rules)
    assert sorted(order) == sorted(rules)
    passed = [{r[0] for r in df.where(first_broken_rule(rules, o).isNull()).collect()} for o in (order, order[::-1], sorted(rules))]
    assert passed[0] == passed[1] == passed[2] == {0, 1, 2}


def test_sample_comes_from_few_files(spark, scratch):
    spark.range(4000).repartition(40).write.parquet(f"{scratch}/with space")
    table = spark.read.parquet(f"{scratch}/with space")
    files = some_rows(table, 400).select("id", "_metadata.file_path").distinct()
    assert 250 < files.count() < 550 and files.select("file_path").distinct().count() == 8
    assert some_rows(spark.range(30)).count() == 30 and some_rows(spark.range(0)).count() == 0


def test_a_long_text_is_not_rejected_for_repeating_its_vocabulary(spark):
    """Made-up texts: 60,000 words of a vocabulary of 5,000, and the same number of only 50."""
    rng = random.Random(8)
    rich, poor = (" ".join(f"word{rng.randrange(n)}" for _ in range(60_000)) for n in (5000, 50))
    texts = [rich, poor, " ".join(poor.split()[:1100]), " ".join(rich.split()[:1100]), "one", "", None]
    df = with_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rejected = df.where(standard_rules()["few_distinct_words"]).collect()
    assert {r["doc_id"] for r in rejected} == {1, 2}


def test_shards_own_equal_parts_and_move_little():
    shards = [f"s{i}" for i in range(20)]
    table, fewer = shard_table(shards, 5003), shard_table(shards[:-1], 5003)
    sizes = collections.Counter(table.tolist())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    stayed = table != 19
    assert (table[stayed] == fewer[stayed]).mean() > 0.8
    with pytest.raises(ValueError):
        shard_table(["a", "a"])
    with pytest.raises(ValueError):
        shard_table(["a"], 5000)


def test_placement_keeps_rows_and_depends_on_the_key_alone(spark):
    df = spark.createDataFrame([(i % 50, None if i % 7 else "x", "slot") for i in range(400)], "k long, t string, slot string")
    out = place(spark, df, ["k", "t"], ["a", "b", "c"], size=101)
    rows = out.collect()
    assert out.columns == ["k", "t", "slot", "shard"] and len(rows) == 400
    assert len({(r["k"], r["t"], r["shard"]) for r in rows}) == len({(r["k"], r["t"]) for r in rows})
    assert place(spark, df.limit(0), ["k"], ["a"], size=101).count() == 0
    with pytest.raises(ValueError):
        place(spark, out, ["k"], ["a"])
