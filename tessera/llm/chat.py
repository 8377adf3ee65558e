"""Conversations formatted as training windows within a token budget.

Each turn reads ``<turn ROLE>TEXT</turn>``.  Inside roles and texts the characters
``\\``, ``<`` and ``>`` get a backslash in front, so no text can end its turn or
begin another, and taking the backslashes off again gives the exact text.

A conversation is cut into windows between turns.  The running sum of the turns'
tokens tells where: a turn belongs to the stretch of the conversation that it
begins in, and one too long to follow others has a window of its own.  A window
begins with the conversation's opening system turn, then repeats the latest turns
of the window before it as history, as far as these fit, then has its own turns.
Training is on the assistant's texts; those repeated as history are masked, so
every answer is a target exactly once.

Everything is a DataFrame expression; a task sees one conversation's turns, sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 4096  # tokens of a window
HISTORY = 512  # of which repeated turns may take so many
TURN_END = "</turn>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<>])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """A turn's tokens without a tokenizer: four bytes each, and four for its marks."""
    return (F.octet_length(text) / 4).cast("long") + 4


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations given as one row per turn (conv_id, turn, role, text).

    Returns a row per window: conv_id, window (from 0), formatted, n_repeated (turns
    at its start that an earlier window holds), n_turns, n_tokens, and targets, the
    spans (start, length, in code points from 0) that the loss is taken over.

    A window exceeds the budget only if a single turn, with the system turn, does:
    turns are never cut.  A null text or role is an empty one; turns are ordered by
    turn, then role and text, and repeated rows are turns of their own; null ids
    form one conversation.  Further columns are ignored.
    """
    if not 0 <= history <= budget // 4:
        raise ValueError("history may take a quarter of the budget at most")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("tokens", estimated_tokens(F.col("text")))
            .withColumn("place", F.row_number().over(in_order))
            .withColumn("begin", F.coalesce(F.sum("tokens").over(before), F.lit(0))))

    # the opening system turn is at hand in every window
    system = F.first(F.when((F.col("place") == 1) & (F.col("role") == "system"),
                            F.struct("text", "tokens"))).over(in_order)
    rows = rows.withColumn("system", system).withColumn(
        "reserved", F.coalesce(F.col("system.tokens"), F.lit(0)))

    # new windows: at each stretch's first turn, and around long turns
    stretch = F.floor(F.col("begin") / F.greatest(F.lit(budget - 2 * history) - F.col("reserved"), F.lit(1)))
    rows = (rows.withColumn("stretch", stretch).withColumn("long", F.col("tokens") > 2 * history)
            .withColumn("opens", (F.col("place") > 1) & (
                F.col("long") | F.lag("long").over(in_order)
                | (F.col("stretch") != F.lag("stretch").over(in_order))))
            .withColumn("window", F.sum(F.col("opens").cast("long")).over(in_order)))

    # each turn goes to its own window and, as possible history, to the next
    turn_in = F.explode(F.array(
        F.struct("window", F.lit(True).alias("own")),
        F.struct((F.col("window") + 1).alias("window"), F.lit(False).alias("own"))))
    fits = (F.col("own") | (F.col("role") != "system")) & (F.col("own") | (F.col("tokens") <= history))
    of_window = Window.partitionBy("conv_id", "window")
    rows = (rows.withColumn("in", turn_in).withColumn("window", F.col("in.window")).withColumn("own", F.col("in.own"))
            .where(fits)
            .withColumn("own_begin", F.min(F.when(F.col("own"), F.col("begin"))).over(of_window))
            .withColumn("own_tokens", F.sum(F.when(F.col("own"), F.col("tokens"))).over(of_window)))
    room = F.least(F.lit(history), F.lit(budget) - F.col("reserved") - F.col("own_tokens"))
    rows = rows.where(F.col("own_begin").isNotNull()
                      & (F.col("own") | (F.col("own_begin") - F.col("begin") <= room)))

    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    body = escape(F.col("text"))
    parts = (rows.select("conv_id", "window", "place", "own", "role", "tokens", "system",
                         head.alias("head"), body.alias("body"))
             .groupBy("conv_id", "window")
             .agg(F.array_sort(F.collect_list(F.struct("place", "own", "role", "tokens", "head", "body"))).alias("turns"),
                  F.first("system").alias("system")))
    opening = F.when((F.col("window") > 0) & F.col("system").isNotNull(), F.array(F.struct(
        F.lit(0).alias("place"), F.lit(False).alias("own"), F.lit("system").alias("role"),
        F.col("system.tokens").alias("tokens"), F.lit("<turn system>").alias("head"),
        escape(F.col("system.text")).alias("body"))))
    parts = parts.withColumn("turns", F.coalesce(F.concat(opening, "turns"), "turns"))

    # where each turn's text lies, by a running sum over the window's turns
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        text_at = state["at"] + F.length(t["head"])
        target = t["own"] & (t["role"] == "assistant")
        span = F.array(F.struct(text_at.alias("start"), F.length(t["body"]).alias("length")))
        return F.struct((text_at + F.length(t["body"]) + len(TURN_END)).alias("at"),
                        F.when(target, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return parts.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: ~t["own"])).alias("n_repeated"),
        F.size("turns").alias("n_turns"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"),
        F.aggregate("turns", start, add, lambda s: s["spans"]).alias("targets"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows: conv_id, turns (role and text of
    every turn once, in order) and targets (the unmasked texts, in order)."""
    raw = F.split("formatted", TURN_END, -1)
    own = F.slice(raw, F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated"))
    head = r"(?s)^<turn ((?:[^\\>]|\\.)*+)>(.*)$"
    turns = F.transform(own, lambda t: F.struct(
        unescape(F.regexp_extract(t, head, 1)).alias("role"), unescape(F.regexp_extract(t, head, 2)).alias("text")))
    targets = F.transform("targets", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return (windows.select("conv_id", "window", turns.alias("turns"), targets.alias("targets"),
                           F.length("formatted").cast("long").alias("n_chars"))
            .groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("w"),
                 F.sum("n_chars").alias("formatted_chars"))
            .select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.targets").alias("targets"),
                    "formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report, by digest, what can be read back from the
    windows: all turns, and the texts that training is on."""
    back = read_turns(chat_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("targets", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
