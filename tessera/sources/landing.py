"""Parsing landing-zone JSON-lines records into typed rows.

Every line is parsed with Spark's ``try_parse_json`` into a VARIANT, which
keeps each value's JSON type (string, integer, decimal, double, null), so
the parser can tell a missing key from a null, a number from a string that
looks like one, and a JSON object from any other JSON value -- all as
built-in expressions, without a Python worker.  A malformed line is never
dropped: it keeps its file, line number and raw text and gets a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_ZONED_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
_END = "end of line"  # stands behind a line to show that nothing else does


def strip_line(raw: Column) -> Column:
    """Drop a leading byte-order mark and leading/trailing spaces, tabs and CRs."""
    no_bom = F.regexp_replace(raw, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^[ \t\r]+|[ \t\r]+$", "")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def with_json_value(lines: DataFrame, text: str) -> DataFrame:
    """Add ``__clean``, the stripped text, and ``__v``, the one JSON value that it is,
    as a VARIANT; null if it is anything else."""
    df = lines.withColumn("__clean", strip_line(F.col(text)))
    # The parser stops at the end of the first value.  In a list with an end mark,
    # a line that is more than one value gives no list, or not one of two.
    # A repeated key is no error here; without the setting, it would be.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = df.withColumn("__l", F.try_parse_json(F.concat(F.lit("["), F.col("__clean"), F.lit(f',"{_END}"]'))))
    whole = ((F.try_variant_get("__l", "$[1]", "string") == _END)
             & F.try_variant_get("__l", "$[2]", "variant").isNull())
    return df.withColumn("__v", F.when(whole, F.variant_get("__l", "$[0]", "variant"))).drop("__l")


def is_json_object() -> Column:
    """Whether a row of ``with_json_value`` holds an object."""
    return (F.col("__v").isNotNull() & F.schema_of_variant("__v").startswith("OBJECT<")
            & F.col("__clean").startswith("{") & F.col("__clean").endswith("}"))


def parse_json_records(lines: DataFrame, text: str, strings: Sequence[str],
                       integers: Sequence[str], numbers: Sequence[str],
                       instants: dict[str, str], optional_integers: Sequence[str] = ()) -> DataFrame:
    """Parse the JSON object in column ``text`` of each row.

    ``strings``/``integers``/``numbers`` name required keys of those JSON
    types; ``instants`` maps a required key holding ISO-8601 date-time text
    with ``Z`` or an offset to the output column for its UTC instant.
    ``optional_integers`` names keys that may be absent or of another type, and
    are null then.
    Adds the typed columns, ``error`` (null, 'empty', 'not_json',
    'missing_field' or 'bad_type', the first that applies) and
    ``is_malformed``.  Typed columns are null on malformed rows.  Other keys
    and key order are ignored.
    """
    required = [*strings, *integers, *numbers, *instants]
    df = with_json_value(lines, text)
    v = F.col("__v")
    # Each key's JSON type once, as its own column ('VOID' for a JSON null,
    # null when the key is absent), so later tests reference it cheaply.
    df = df.withColumns({f"__t_{k}": _json_type(v, k) for k in required})
    missing = F.lit(False)
    for k in required:
        t = F.col(f"__t_{k}")
        missing = missing | t.isNull() | (t == "VOID")
    bad = F.lit(False)
    for k in strings:
        bad = bad | (F.col(f"__t_{k}") != "STRING")
    for k in integers:
        bad = bad | ~F.col(f"__t_{k}").isin(*_INTEGER_TYPES)
    for k in numbers:
        bad = bad | ~_is_number(F.col(f"__t_{k}"))
    # offsets may be written +hh, +hhmm or +hh:mm
    df = df.withColumns({f"__s_{k}": F.regexp_replace(F.regexp_replace(
        F.try_variant_get(v, f"$.{k}", "string"), r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00"),
        r"([+-]\d{2})(\d{2})$", "$1:$2") for k in instants})
    for k in instants:
        s = F.col(f"__s_{k}")
        bad = (bad | (F.col(f"__t_{k}") != "STRING") | ~s.rlike(_ZONED_DATETIME)
               | F.try_to_timestamp(s).isNull())
    error = (F.when(F.col("__clean") == "", F.lit("empty"))
             .when(~is_json_object(), F.lit("not_json"))
             .when(missing, F.lit("missing_field"))
             .when(bad, F.lit("bad_type")))
    df = df.withColumn("error", error)
    good = F.col("error").isNull()
    typed = {}
    for k in strings:
        typed[k] = F.when(good, F.try_variant_get(v, f"$.{k}", "string"))
    for k in integers:
        typed[k] = F.when(good, F.try_variant_get(v, f"$.{k}", "bigint"))
    for k in numbers:
        typed[k] = F.when(good, F.try_variant_get(v, f"$.{k}", "double"))
    for k, out in instants.items():
        typed[out] = F.when(good, F.try_to_timestamp(F.col(f"__s_{k}")))
    for k in optional_integers:
        typed[k] = F.when(good & _json_type(v, k).isin(*_INTEGER_TYPES), F.try_variant_get(v, f"$.{k}", "bigint"))
    df = df.withColumns(typed)
    helpers = ["__clean", "__v", *[f"__t_{k}" for k in required], *[f"__s_{k}" for k in instants]]
    return df.withColumn("is_malformed", ~good).drop(*helpers)
