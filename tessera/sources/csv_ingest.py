"""Reading delimited text exports into typed rows without losing bad lines.

Spark's CSV reader in PERMISSIVE mode with a corrupt-record column parses
each line against a fixed schema; a line with the wrong number of fields or
a value that does not parse as its column's type keeps its raw text in that
column instead of failing the job or vanishing.  Files are split across
tasks like any other text input, so this scales with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_flagged(spark: SparkSession, path: str, schema: T.StructType,
                     corrupt_column: str = "corrupt_record", header: bool = False,
                     timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Typed rows of the CSV files at ``path``; malformed lines are kept with
    their raw text in ``corrupt_column`` (null on good lines).  Empty fields
    read as null."""
    full = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    return (spark.read.schema(full)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_column)
            .option("header", header)
            .option("timestampNTZFormat", timestamp_format)
            .option("timestampFormat", timestamp_format + "XXX")
            .csv(path))
