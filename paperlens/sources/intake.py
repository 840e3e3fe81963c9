"""Landed paper files: intake state, document validation, bronze records.

Files land in ``landing/YYYY-MM-DD/<name>.json`` or ``.jsonl``.  The intake
state keeps, for each path, its landing with the latest ``landed_at`` (a
landing recorded twice counts once).  A ``.jsonl`` path holds one document per
non-blank line (lines numbered from 1 among all lines); any other path holds
one document, its whole content.

A document is valid when it parses as JSON, is an object, has a non-empty
string ``paper_id``, and its ``body_text`` is absent, null or a list of
objects.  Otherwise it is quarantined with the first failing reason:
``empty``, ``not_json``, ``not_object``, ``no_paper_id``, ``bad_body_text``.

Validation parses each document once into a VARIANT (``try_parse_json``),
so it stays in the JVM.  An object may repeat a name; its last value counts.  A valid document is kept whole in the bronze record:
one JSON line holding the intake fields under ``_intake`` followed by every
top-level field of the document, known or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions.text import is_blank
from paperlens.sources.files import JSON_TIMESTAMP_FORMAT, scan_json_documents, sink_text_lines
from paperlens.sources.tables import DOCUMENT_FIELDS

INTAKE_FIELD = "_intake"
BRONZE_DOCUMENT_DDL = (
    f"{INTAKE_FIELD} struct<file_path:string,line:int,landed_at:timestamp>, paper_id string, "
    + ", ".join(f"{name} {ddl}" for name, ddl in DOCUMENT_FIELDS.items())
)
DOCUMENT_COLUMNS = ("file_path", "line", "landed_at", "paper_id", *DOCUMENT_FIELDS)
QUARANTINE_COLUMNS = ("file_path", "landed_at", "line", "reason")


def landing_records(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Landing records (``file_path, landed_at, content``) for the files of a folder.

    Each file is read whole; its path and modification time come from the
    file source's metadata, so a folder of paper JSON files feeds the same
    intake as the landing table.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(folder, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def intake_state(paper_files: DataFrame) -> DataFrame:
    """Each file_path's latest landing: ``file_path, landed_at, content``."""
    return paper_files.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.max_by("content", "landed_at").alias("content"),
    )


def split_documents(state: DataFrame) -> DataFrame:
    """One row per document: ``file_path, landed_at, line, document``.

    ``line`` is the 1-based line number in a ``.jsonl`` path, else null.
    Blank lines of ``.jsonl`` files are not documents.
    """
    is_lines = F.col("file_path").endswith(".jsonl")
    pieces = F.when(is_lines, F.split(F.col("content"), "\n", -1)).otherwise(F.array(F.col("content")))
    exploded = state.select("file_path", "landed_at", is_lines.alias("_lines"), F.posexplode(pieces).alias("_pos", "document"))
    return exploded.filter(~F.col("_lines") | ~is_blank("document")).select(
        "file_path",
        "landed_at",
        F.when(F.col("_lines"), (F.col("_pos") + 1).cast("int")).alias("line"),
        "document",
    )


END_MARK = "end of landed document"
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def _object_start(doc: Column) -> Column:
    return doc.rlike(r"^[ \t\n\r]*\{")


@contextmanager
def _repeated_names_allowed(spark: SparkSession) -> Iterator[None]:
    """JSON parsers built inside take objects that repeat a name (the last value
    counts); the session's own setting is put back afterwards."""
    before = spark.conf.get(REPEATED_NAMES, "false")
    spark.conf.set(REPEATED_NAMES, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_NAMES, before)


def classify(documents: DataFrame) -> DataFrame:
    """Add ``parsed`` (VARIANT) and ``reason`` (null when the document is valid)."""
    # The parser stops after the first value, so whatever follows it would be
    # lost.  With an end mark behind the document, only a text that is one
    # value and nothing else gives a list of just the two.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("document"), F.lit(f',"{END_MARK}"]')))
    alone = (F.try_variant_get(listed, "$[1]", "string") == END_MARK) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    parsed = F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))
    with _repeated_names_allowed(documents.sparkSession):
        with_v = documents.withColumn("parsed", parsed)
    v = F.col("parsed")
    pid = F.try_variant_get(v, "$.paper_id", "variant")
    body = F.try_variant_get(v, "$.body_text", "variant")
    body_items = F.try_variant_get(v, "$.body_text", "array<variant>")
    body_ok = (
        body.isNull()
        | F.is_variant_null(body)
        | (
            body_items.isNotNull()
            & F.forall(body_items, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
        )
    )
    pid_ok = (
        pid.isNotNull()
        & (F.schema_of_variant(pid) == "STRING")
        & (F.try_variant_get(v, "$.paper_id", "string") != "")
    )
    reason = (
        F.when(is_blank("document"), F.lit("empty"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~_object_start(F.col("document")), F.lit("not_object"))
        .when(~pid_ok, F.lit("no_paper_id"))
        .when(~body_ok, F.lit("bad_body_text"))
    )
    return with_v.withColumn("reason", reason)


def bronze_lines(classified: DataFrame) -> DataFrame:
    """Valid documents as single-line JSON records (column ``value``)."""
    intake = F.to_json(
        F.struct("file_path", "line", "landed_at"),
        {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "false"},
    )
    body = F.substring(F.to_json(F.col("parsed")), 2, 1 << 30)
    line = F.concat(F.lit('{"' + INTAKE_FIELD + '":'), intake, F.lit(","), body)
    return classified.filter(F.col("reason").isNull()).select(line.alias("value"))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_bronze_documents(classified: DataFrame, path: str, n: int | None = 3) -> str:
    """Replace ``path`` with the valid documents as JSON Lines in ``n`` parts."""
    return sink_text_lines(bronze_lines(classified), "value", path, n)


def read_bronze_documents(spark: SparkSession, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of a bronze document dataset (unknown fields stay on disk); ``keep`` names partition columns to add."""
    raw = scan_json_documents(spark, path, BRONZE_DOCUMENT_DDL)
    return raw.select(
        F.col(f"{INTAKE_FIELD}.file_path").alias("file_path"),
        F.col(f"{INTAKE_FIELD}.line").alias("line"),
        F.col(f"{INTAKE_FIELD}.landed_at").alias("landed_at"),
        "paper_id",
        *DOCUMENT_FIELDS,
        *keep,
    )
