"""Readers and writers at the edges: change logs, CSV exports, JDBC scans, samples."""

from agora.sources.changelog import SourceSet, read_table

__all__ = ["SourceSet", "read_table"]
