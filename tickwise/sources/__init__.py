"""Readers for traces, raw trace lines and seed centroids, and the report writer."""

from tickwise.sources.centroids import (
    parse_centroid_lines,
    read_seed_file,
    seed_centroids,
)
from tickwise.sources.reports import write_lines
from tickwise.sources.trace import (
    load_instances,
    load_trace,
    parse_trace_lines,
    read_trace_text,
)

__all__ = [
    "load_instances",
    "load_trace",
    "parse_centroid_lines",
    "parse_trace_lines",
    "read_seed_file",
    "read_trace_text",
    "seed_centroids",
    "write_lines",
]
