"""Reading and writing: corpus tables, CSV, JSON Lines and landed paper files."""

from paperlens.sources.files import (
    read_back,
    repartition_output,
    scan_csv_inferred,
    scan_csv_strings,
    scan_json_documents,
    sink_csv,
    sink_json_lines,
    sink_snapshot,
    sink_table,
    snapshot_path,
)
from paperlens.sources.tables import catalogue, lexicon, paper_files, papers, read_table

__all__ = [
    "catalogue", "lexicon", "paper_files", "papers", "read_back", "read_table",
    "repartition_output", "scan_csv_inferred", "scan_csv_strings", "scan_json_documents",
    "sink_csv", "sink_json_lines", "sink_snapshot", "sink_table", "snapshot_path",
]
