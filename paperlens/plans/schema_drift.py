"""How the fields of landed paper documents change from release to release."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.functions.dates import folder_date
from paperlens.plans.intake import classified_documents
from paperlens.session import materialise
from paperlens.sources import tables

_TYPES = {str: "string", bool: "boolean", int: "number", float: "number"}


class _Members(list):
    """The members of a JSON object as pairs, repeated names included."""


def document_fields(document: str) -> set[tuple[str, str]]:
    """Every field of a JSON object as ``(path, type)``.

    Names are joined by dots, with ``[]`` for the elements of an array.  Null
    values have no type and so leave no field.
    """
    found: set[tuple[str, str]] = set()
    waiting = [("", json.loads(document, object_pairs_hook=_Members))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            kind, below = "object", [(f"{path}.{name}" if path else name, v) for name, v in value]
        elif isinstance(value, list):
            kind, below = "array", [(f"{path}[]", v) for v in value]
        else:
            kind, below = _TYPES.get(type(value)), []
        if path and kind:
            found.add((path, kind))
        waiting += below
    return found


def field_types(documents: DataFrame) -> DataFrame:
    """Rows ``(release, field, types)`` over ``documents`` (``release, document``), types sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()  # a partition's releases share most of their fields
        for batch in batches:
            new: list = []
            for release, document in zip(*(c.to_pylist() for c in batch.columns)):
                for field, kind in document_fields(document):
                    if (release, field, kind) not in seen:
                        seen.add((release, field, kind))
                        new.append((release, field, kind))
            if len(seen) > 1_000_000:
                seen.clear()
            columns = list(zip(*new)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.date32()), *(pa.array(c, pa.string()) for c in columns[1:])], names=["release", "field", "type"])

    fields = documents.select("release", "document").mapInArrow(run, "release date, field string, type string")
    return fields.groupBy("release", "field").agg(F.array_sort(F.collect_set("type")).alias("types"))


def schema_changes(documents: DataFrame) -> DataFrame:
    """Fields that are new, lost or of other types than in the release before that has documents.

    Rows ``(release, field, change, types_before, types_after)``; the first release gives none.
    """
    types = materialise(field_types(documents), "schema_drift")
    releases = documents.select("release").distinct()
    # One row for each release.
    following = materialise(releases.withColumn("next", F.lead("release").over(Window.orderBy("release"))), "schema_drift")
    before = types.join(F.broadcast(following), "release").filter("next is not null").select(F.col("next").alias("release"), "field", F.col("types").alias("types_before"))
    after = types.join(F.broadcast(following.agg(F.min("release").alias("first"))), F.col("release") > F.col("first")).select("release", "field", F.col("types").alias("types_after"))
    none = F.array().cast("array<string>")
    both = before.join(after, ["release", "field"], "full").withColumns({c: F.coalesce(c, none) for c in ("types_before", "types_after")})
    change = F.when(F.size("types_before") == 0, "new").when(F.size("types_after") == 0, "lost").otherwise("retyped")
    return both.filter("types_before <> types_after").select("release", "field", change.alias("change"), "types_before", "types_after")


def paper_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the landed documents' fields by the release date of their folder, documents with other faults included."""
    documents = classified_documents(tables.paper_files(spark, tables_dir))
    objects = documents.filter(F.col("reason").isNull() | F.col("reason").isin("no_paper_id", "bad_body_text"))
    return schema_changes(objects.select(folder_date("file_path").alias("release"), "document").filter("release is not null"))
