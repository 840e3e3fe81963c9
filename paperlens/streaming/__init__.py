"""Structured Streaming intake of landed paper files."""

from paperlens.streaming.intake_stream import (
    current_disease_counts,
    current_documents,
    landing_stream,
    run_intake_stream,
    streaming_disease_counts,
    streaming_paper_ingest,
    windowed_disease_counts,
)

__all__ = [
    "current_disease_counts", "current_documents", "landing_stream", "run_intake_stream",
    "streaming_disease_counts", "streaming_paper_ingest", "windowed_disease_counts",
]
