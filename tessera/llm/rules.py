"""Document quality rules as a short-circuit cascade.

A document fails at the first rule that it breaks, and later rules are not
evaluated for it.  The cheapest order applies rules by how many documents they
reject per second, so each rule's cost and rejections are first measured on a
sample.  The order decides only how much work is done, never whether a document
passes.

All rules and counts are SQL expressions over the text.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.writes import written
from tessera.sources.tables import load_table

SAMPLE_ROWS = 2000  # texts that the order of the rules is estimated on, about
SAMPLE_FILES = 8    # that they come from, at most
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
STRETCH_WORDS = 1000

_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Runs without ASCII white space; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, in place of
    columns that already have these names.

    n_repeat_words counts the words that lie in an eight-word window which the text
    holds at least twice.  Windows are compared by 64-bit hashes: sorted with their
    places, equal ones are neighbours, and the sorted places give the words that
    they cover, in n log n steps however much a text repeats itself.
    """
    source = F.col(text)
    rows = (docs.withColumn("__words", words_of(source))
            .withColumn("n_words", F.size("__words").cast("long"))
            .withColumn("__hash", F.transform("__words", lambda w: F.xxhash64(w))))
    windows = F.when(F.col("n_words") > REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("__hash") - (REPEAT_WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("__hash", i, REPEAT_WINDOW))))
    rows = rows.withColumn("__windows", windows)
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    rows = rows.withColumn("__sorted", F.when(repeats, F.array_sort(F.transform(
        "__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def is_repeated(x: Column, k: Column) -> Column:
        neighbours = [F.try_element_at("__sorted", F.nullif(k + d, F.lit(0)))["h"] for d in (0, 2)]
        before = F.when(k > 0, neighbours[0] == x["h"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(neighbours[1] == x["h"], F.lit(False))

    rows = rows.withColumn("__places", F.array_sort(F.transform(
        F.filter("__sorted", is_repeated), lambda x: x["i"])))
    covered = F.aggregate("__places", F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
                          lambda s, i: F.struct((s["n"] + F.least(F.lit(REPEAT_WINDOW), i - s["last"])).alias("n"),
                                                i.alias("last")), lambda s: s["n"])
    lines = lines_with_words(source)
    return (rows.withColumn("word_chars", F.coalesce(
                F.length(F.regexp_replace(source, _SPACE, "")), F.lit(0)).cast("long"))
            .withColumn("n_symbols", F.coalesce(F.regexp_count(source, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"))
            .withColumn("__lines", lines)
            .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("__words", "__hash", "__windows", "__sorted", "__places", "__lines"))


def distinct_by_stretch(words: Column) -> Column:
    """The distinct words of each stretch of an array, summed up.

    Any language repeats more of its words the longer a text gets, so their share
    in a whole text says little about its quality.  Stretches of one text have equal
    lengths, of ``STRETCH_WORDS`` to twice as many words; a shorter text is one stretch.
    """
    def total(all_words: Column) -> Column:
        n = F.size(all_words)
        length = F.ceil(n / F.greatest(F.floor(n / STRETCH_WORDS), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1)), F.greatest(length, F.lit(1))), F.lit(0),
                           lambda sum_, i: sum_ + F.size(F.array_distinct(F.slice(all_words, i, length))))

    return F.transform(F.array(words), total)[0]  # splits the text once, not for each stretch


def standard_rules(text: str = "text") -> dict[str, Column]:
    """Name and condition of what a document is rejected for, for rows ``with_counts``."""
    t, n_words = F.col(text), F.col("n_words")
    count = lambda pattern: F.regexp_count(t, F.lit(pattern))
    return {
        "symbols": F.col("n_symbols") * 5 > n_words,
        "exclamations": count("!") * 5 > n_words,
        "capitals": count(r"\p{Lu}") * 2 > count(r"\p{L}"),
        "few_letters": count(r"\p{L}") * 2 < F.length(t),
        "long_words": F.length(t) > n_words * 30,
        # more than twice as many lines as different ones, and two to spare
        "repeated_lines": (F.col("n_dup_lines") > 2) & (
            F.col("n_dup_lines") * 2 > F.size(lines_with_words(t)) + 2),
        "few_distinct_words": distinct_by_stretch(F.split(t, _SPACE)) * 10 < n_words,
    }


def some_rows(table: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` rows of a table of files, read from a few of them only."""
    files = sorted({unquote(path.rsplit("/", 1)[-1]) for path in table.inputFiles()})
    if len(files) > SAMPLE_FILES:
        few = files[::len(files) // SAMPLE_FILES][:SAMPLE_FILES]
        table = table.where(F.col("_metadata.file_name").isin(few))
    return table.sample(min(1.0, rows / max(1, table.count())), seed=1)


def cheapest_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Rule names by falling rejections per second on a small sample."""
    sample = written(sample.sparkSession, sample, "rules-sample")

    def run(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    run(F.lit(False))
    base = run(F.lit(False))[0]
    found = {name: run(condition) for name, condition in rules.items()}
    return sorted(rules, key=lambda name: -(found[name][1] + 0.01) / max(found[name][0] - base, 1e-3))


def first_broken_rule(rules: Mapping[str, Column], order: list[str]) -> Column:
    """The name of the first rule in ``order`` that a row breaks, or null.  A
    condition that is null for a row does not reject it."""
    if not order:
        return F.lit(None).cast("string")
    cascade = F.when(rules[order[0]], order[0])
    for name in order[1:]:
        cascade = cascade.when(rules[name], name)
    return cascade


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document.  One with too few words, or with too
    many in repeated passages, fails outright; the others go through the cascade."""
    table = load_table(spark, data_dir, "documents")
    docs, rules = table.select("doc_id", "text"), standard_rules()
    order = cheapest_order(with_counts(some_rows(table).select("text")), rules)
    counted = with_counts(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))
    broken = F.when(~F.col("base_failed"), first_broken_rule(rules, order))
    return counted.withColumn("broken_rule", broken).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("broken_rule").isNull()).alias("kept"), "broken_rule")
