"""CSV and JSON Lines sources and sinks.

CSV written by this library round-trips every string value: quotes are
escaped by doubling, values keep edge spaces, and null is written as the marker
``\\N`` so the empty string stays distinct from null.  Line breaks and backslashes inside values are written as
``\\n``, ``\\r`` and ``\\b``, which reading turns back.  Every row is thus one
line, and large files are split among many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

#: For CSV from elsewhere, whose quoted values may hold line breaks.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

_OWN_CSV_READ_OPTIONS = CSV_READ_OPTIONS | {"multiLine": "false"}
#: In this order when written, in reverse when read.
_ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))

# JSON timestamps keep microseconds so they survive a round trip.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _map_strings(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: change(F.col(f"`{c}`")) for c in texts}) if texts else df


def _escape(df: DataFrame) -> DataFrame:
    """Keep each row on one line, and no value looking like the null marker."""
    return _map_strings(df, lambda c: reduce(lambda text, e: F.replace(text, F.lit(e[0]), F.lit(e[1])), _ESCAPES, c))


def _unescape(df: DataFrame) -> DataFrame:
    plain = lambda c: reduce(lambda text, e: F.replace(text, F.lit(e[1]), F.lit(e[0])), _ESCAPES[::-1], c)
    return _map_strings(df, lambda c: F.when(c.contains("\\"), plain(c)).otherwise(c))


def repartition_output(df: DataFrame, n: int | None) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions (one part file each)."""
    return df if n is None else df.repartition(n)


def scan_csv_strings(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV parts written by :func:`sink_csv`; every column is a string unless ``schema`` says otherwise."""
    reader = spark.read.options(**_OWN_CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return _unescape(reader.csv(path))


def scan_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV parts written by :func:`sink_csv` with column types inferred from the values.

    Inference costs one extra pass over the data (or a sample of it when
    ``sampling_ratio`` < 1).
    """
    reader = spark.read.options(**_OWN_CSV_READ_OPTIONS).option("inferSchema", "true")
    return _unescape(reader.option("samplingRatio", str(sampling_ratio)).csv(path))


def sink_csv(df: DataFrame, path: str, n: int | None = None) -> str:
    """Replace ``path`` with CSV parts, each with a header row."""
    repartition_output(_escape(df), n).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def snapshot_path(prefix: str, at: datetime) -> str:
    """``<prefix>_timestamp_YYYY-MM-DD_HH-MM-SS``."""
    return f"{prefix}_timestamp_{at.strftime('%Y-%m-%d_%H-%M-%S')}"


def sink_snapshot(df: DataFrame, prefix: str, at: datetime, fmt: str = "csv") -> str:
    """Write ``df`` under a path named from ``at``; earlier snapshots stay.

    A snapshot for the same instant belongs to the same run, for example one
    that failed and is tried again, and is replaced.
    """
    path = snapshot_path(prefix, at)
    writer_df = df.coalesce(1)
    if fmt == "csv":
        _escape(writer_df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer_df.write.mode("overwrite").format(fmt).save(path)
    return path


def scan_json_documents(spark: SparkSession, path: str, schema: str | T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read JSON documents: JSON Lines by default, whole-file documents with ``multi_line``.

    Passing ``schema`` skips inference and lets Spark read only the fields
    asked for.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower()).option(
        "timestampFormat", JSON_TIMESTAMP_FORMAT
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def sink_json_lines(df: DataFrame, path: str, n: int | None = None) -> str:
    """Replace ``path`` with JSON Lines parts; nesting, empty lists and nulls kept."""
    (
        repartition_output(df, n)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )
    return path


def sink_text_lines(df: DataFrame, column: str, path: str, n: int | None = None) -> str:
    """Replace ``path`` with the values of one string column, one per line."""
    repartition_output(df.select(column), n).write.mode("overwrite").text(path)
    return path


def sink_table(df: DataFrame, path: str, fmt: str = "parquet", n: int | None = None) -> str:
    """Replace ``path`` with ``df`` in ``fmt`` (Parquet unless asked otherwise)."""
    if fmt == "csv":
        return sink_csv(df, path, n)
    if fmt == "json":
        return sink_json_lines(df, path, n)
    repartition_output(df, n).write.mode("overwrite").format(fmt).save(path)
    return path


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by :func:`sink_table`."""
    if fmt == "csv":
        return scan_csv_strings(spark, path, schema)
    if fmt == "json":
        return scan_json_documents(spark, path, schema)
    return spark.read.format(fmt).load(path)
