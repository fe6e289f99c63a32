"""Table schemas, readers and publishing sinks."""

from episcope.sources.tables import read_disease_csvs, read_table
from episcope.sources.sinks import publish_table, publish_once

__all__ = ["read_disease_csvs", "read_table", "publish_table", "publish_once"]
