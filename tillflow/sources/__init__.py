"""Readers and writers: landing listings, CSV batches, Parquet inputs and catalog tables."""

from tillflow.sources.tables import read_input

__all__ = ["read_input"]
