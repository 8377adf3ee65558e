"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- money -----------------------------------------------------------------

def cents(c: Column | str, precision: int = 18) -> Column:
    """A double amount with at most two decimals as an exact DECIMAL(p, 2)."""
    return col_of(c).cast(T.DecimalType(precision, 2))


def exact_sum_as_double(c: Column) -> Column:
    """Sum exact decimal terms and return the total as a double.

    Summing doubles depends on the order rows arrive in; decimals do not,
    so partial aggregates on every map task combine to the same total.
    """
    return F.sum(c).cast(T.DoubleType())


def net_price(price: Column | str, discount: Column | str) -> Column:
    """price * (1 - discount), exact for inputs with at most two decimals."""
    return cents(price, 12) * (F.lit(1) - col_of(discount).cast(T.DecimalType(4, 2)))


def fare_plus_tip(fare: Column | str = "fare", tip: Column | str = "tip") -> Column:
    """fare + tip in exact cents, a null part counting as zero."""
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    return F.coalesce(cents(fare), zero) + F.coalesce(cents(tip), zero)


# --- time ------------------------------------------------------------------

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a TIMESTAMP instant in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_key(d: Column | str) -> Column:
    """yyyymmdd as an integer."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds with fractions from ``start`` to ``end``; null if either is null."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(1_000_000.0)


def to_utc_instant(ts: Column | str) -> Column:
    """Read a zone-less TIMESTAMP_NTZ as a UTC instant (TIMESTAMP), whatever
    the session zone: the UTC wall clock is moved to the session zone's wall
    clock, which the cast then reads as that instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col_of(ts)).cast("timestamp")


# --- text ------------------------------------------------------------------

def value_text(c: Column | str, data_type: T.DataType) -> Column:
    """A value written as text the way profiles report it.

    Integers in decimal, doubles in shortest round-trip text, instants
    (TIMESTAMP) as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC whatever the session
    zone, zone-less timestamps as stored, dates as ``yyyy-MM-dd``, strings
    unchanged.
    """
    c = col_of(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(c)
    if isinstance(data_type, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()),
                             "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(data_type, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes
    only the space character)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def double_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double in plain decimal notation.

    From 1e7 on and below 1e-3, Spark's own text is like ``1.234E-5``; the decimal
    point is then moved to its place.  On some Java versions it has more digits than
    it takes to tell a double from its neighbours, so fewer are tried first.
    NaN and infinities keep Spark's text.
    """
    value = col_of(c)
    text = value.cast("string")
    fewer = [F.regexp_replace(F.format_string(f"%.{n}e", value), r"(\.\d+?)0*e\+?", "$1E") for n in range(12, 17)]
    text = F.when(F.length(F.regexp_extract(text, r"\.(\d+)E", 1)) > 15, F.coalesce(
        *[F.when(t.try_cast("double") == value, t) for t in fewer], text)).otherwise(text)
    sign, first, rest, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in (1, 2, 3, 4))
    rest, power = F.regexp_replace(rest, "^0$", ""), power.try_cast("int")
    padded = F.rpad(rest, F.greatest(power, F.length(rest)), "0")
    large = F.concat(first, F.substring(padded, F.lit(1), power), F.lit("."),
                     F.coalesce(null_if_empty(F.substring(padded, power + 1, F.length(padded))), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def collapse_spaces(c: Column | str) -> Column:
    """Trim and collapse every run of white space to one space."""
    return strip_spaces(F.regexp_replace(col_of(c), r"\s+", " "))


def null_if_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)
