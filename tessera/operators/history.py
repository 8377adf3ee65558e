"""Type 2 (slowly changing dimension) history and as-of lookups.

``build_history`` turns an ordered sequence of states per key into versions
with half-open validity ``[valid_from, valid_to)``: a version starts at the
first state and wherever the tracked columns differ from the previous
state's (null equal to null); runs of equal states collapse.

``attach_as_of`` attaches to each fact the version valid at the fact's time.
It is not an equi-join followed by a range filter -- that would pair every
fact of a key with every version of the key before filtering.  Facts and
version starts are unioned into one sorted stream per key and each fact
takes the last version start at or before it (``last(..., ignorenulls)``
over a running frame), which is one sort and no pair explosion.

Both need "the previous row of the same key".  A window partitioned by the
key alone would put every row of a hot key (say a third of the table) in one
task.  So windows are partitioned by (key, time bucket) -- one day by
default -- and each bucket is seeded with the last row (or version) of the
key's earlier buckets, found from a one-row-per-(key, bucket) summary (a
grouped aggregate, combined map-side) windowed over buckets.  A hot key's
rows spread over its buckets; only its summary, one row per bucket, is
ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BUCKET_MICROS = 86_400_000_000  # width of the time buckets that split a key's rows: one day
_BEFORE_ALL = -(2 ** 62)  # bucket of rows without a time; sorts first, like null times


def _ordered(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts: str | Column, width_micros: int = BUCKET_MICROS) -> Column:
    """Bucket number of a timestamp (null times share the first bucket)."""
    c = _ordered(ts).cast("timestamp")
    return F.coalesce(F.floor(F.unix_micros(c) / F.lit(width_micros)).cast("bigint"),
                      F.lit(_BEFORE_ALL).cast("bigint"))


def neighbour_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                       bucket: str, value: Column, name: str, previous: bool = True) -> DataFrame:
    """Add ``name``: ``value`` on the previous (or next) row of the same key
    in ``order``; null on the key's first (last) row.

    ``order`` must be total within a key and ``bucket`` must not decrease
    along it.  Keys must be non-null.
    """
    keys = list(keys)
    order_cols = [_ordered(o) for o in order]
    packed = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)], value.alias("__v"))
    df = df.withColumn("__pk", packed)
    pick = F.max if previous else F.min
    ends = df.groupBy(*keys, bucket).agg(pick("__pk").alias("__end"))
    w_buckets = Window.partitionBy(*keys).orderBy(bucket)
    shift = F.lag if previous else F.lead
    seeds = ends.select(*keys, bucket, shift("__end").over(w_buckets).alias("__seed"))
    df = df.join(seeds, [*keys, bucket], "left")
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    near = F.coalesce(shift("__pk").over(w_in), F.col("__seed"))
    return df.withColumn(name, near.getField("__v")).drop("__pk", "__seed")


def build_history(states: DataFrame, keys: Sequence[str], ts: str,
                  order: Sequence[str | Column], tracked: Sequence[str],
                  closes: Column | None = None, carry: Sequence[str] = (),
                  bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Versions of ``tracked`` per key from an ordered state sequence.

    ``states`` holds one row per state; ``order`` sorts a key's states (it
    should start with ``ts``).  When ``closes`` is given, rows where it is
    true end the open version without opening a new one (a delete); the next
    non-closing state always opens a version.

    Returns ``keys``, ``tracked``, ``carry`` columns of the opening state,
    ``valid_from`` (its ``ts``), ``valid_to`` (the ts of the next opening or
    closing state, null when open) and ``is_current``.
    """
    keys = list(keys)
    is_close = closes if closes is not None else F.lit(False)
    nonnull = None
    for k in keys:
        c = F.col(k).isNotNull()
        nonnull = c if nonnull is None else nonnull & c
    df = states.where(nonnull).withColumn("__close", F.coalesce(is_close, F.lit(False)))
    state = F.struct(*[F.col(c) for c in tracked])
    # A closing row compares as "no state", so the next state always opens.
    df = df.withColumn("__state", F.when(F.col("__close"), F.lit(None)).otherwise(state))
    df = df.withColumn("__b", time_bucket(ts, bucket_micros))
    df = neighbour_in_order(df, keys, order, "__b",
                            F.struct(F.col("__state").alias("s"), F.col("__close").alias("c")),
                            "__prev")
    prev_state, prev_close = F.col("__prev.s"), F.col("__prev.c")
    opens = (~F.col("__close")) & (F.col("__prev").isNull() | prev_close
                                   | ~prev_state.eqNullSafe(F.col("__state")))
    df = df.withColumn("__opens", opens)
    # Boundaries are the rows that open a version or close one; a closing row
    # directly after another closing row or at the start is not a boundary.
    boundary = F.col("__opens") | (F.col("__close") & F.col("__prev").isNotNull() & ~prev_close)
    edges = df.where(boundary).drop("__prev")
    edges = neighbour_in_order(edges, keys, order, "__b", F.col(ts), "valid_to", previous=False)
    versions = edges.where(F.col("__opens"))
    return versions.select(
        *[F.col(k) for k in keys], *[F.col(c) for c in tracked],
        *[F.col(c) for c in carry if c not in tracked and c not in keys],
        F.col(ts).alias("valid_from"), F.col("valid_to"),
        F.col("valid_to").isNull().alias("is_current"))


def attach_as_of(facts: DataFrame, versions: DataFrame, keys: Sequence[str],
                 fact_ts: str, valid_from: str, valid_to: str,
                 take: Sequence[str], tie: Sequence[str | Column] = (),
                 bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Left as-of join: each fact gets the version with
    ``valid_from <= fact_ts < valid_to`` (a null ``valid_to`` is open).

    When several versions start at the same instant the greatest by ``tie``
    wins.  Facts with a null key or no covering version keep nulls in the
    ``take`` columns.  Returns the fact columns plus ``take``.
    """
    keys = list(keys)
    fact_cols = facts.columns
    vcols = list(dict.fromkeys([valid_from, valid_to, *take]))
    payload = F.struct(*[F.col(c) for c in vcols])
    tie_cols = [(F.col(t) if isinstance(t, str) else t) for t in tie]
    tie_struct = F.struct(*tie_cols) if tie_cols else F.lit(None)

    v = versions.select(
        *[F.col(k) for k in keys],
        F.col(valid_from).alias("__t"),
        F.lit(0).alias("__kind"),
        tie_struct.alias("__tie"),
        payload.alias("__ver"),
        F.lit(None).cast(facts.select(F.struct(*[F.col(c) for c in fact_cols])).schema[0].dataType)
        .alias("__fact"))
    f = facts.select(
        *[F.col(k) for k in keys],
        F.col(fact_ts).alias("__t"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(v.schema["__tie"].dataType).alias("__tie"),
        F.lit(None).cast(v.schema["__ver"].dataType).alias("__ver"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("__fact"))

    unmatched = F.lit(False)
    for k in keys:
        unmatched = unmatched | F.col(k).isNull()
    unmatched = unmatched | F.col("__t").isNull()
    # A fact with a null key or time can match nothing.  Rather than send all
    # of them to one null-key window partition, each gets its own salt; real
    # keys use salt 0, as do the versions.  One pass over the facts.
    f = f.withColumn("__salt", F.when(unmatched, F.monotonically_increasing_id())
                     .otherwise(F.lit(0).cast("bigint")))
    v = v.where(~unmatched).withColumn("__salt", F.lit(0).cast("bigint"))

    stream = v.unionByName(f).withColumn("__b", time_bucket("__t", bucket_micros))
    part = [*keys, "__salt", "__b"]
    # Seed of each bucket: the last version of the key's earlier buckets.
    last_in_bucket = F.max(F.when(F.col("__kind") == 0,
                                  F.struct(F.col("__t"), F.col("__tie"), F.col("__ver"))))
    summary = stream.groupBy(*part).agg(last_in_bucket.alias("__bv"))
    earlier = (Window.partitionBy(*keys, "__salt").orderBy("__b")
               .rowsBetween(Window.unboundedPreceding, -1))
    seeds = summary.select(*part, F.last("__bv", ignorenulls=True).over(earlier).alias("__seed"))
    stream = stream.join(seeds, part, "left")
    w = (Window.partitionBy(*part).orderBy(F.col("__t"), F.col("__kind"), F.col("__tie"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stream = stream.withColumn("__last", F.coalesce(F.last("__ver", ignorenulls=True).over(w),
                                                    F.col("__seed.__ver")))
    matched = stream.where(F.col("__kind") == 1)
    last_to = F.col(f"__last.{valid_to}")
    covers = F.col("__last").isNotNull() & (last_to.isNull() | (F.col("__t") < last_to))
    ver = F.when(covers, F.col("__last"))
    return matched.select(*[F.col(f"__fact.{c}").alias(c) for c in fact_cols],
                          *[ver.getField(c).alias(c) for c in take])
