"""Structured Streaming jobs over arriving deliveries."""

from .deliveries import MANIFEST_SCHEMA, apply_deliveries, read_table, run_delivery_stream, start_delivery_stream

__all__ = ["MANIFEST_SCHEMA", "apply_deliveries", "read_table", "run_delivery_stream", "start_delivery_stream"]
