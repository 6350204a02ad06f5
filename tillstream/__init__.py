"""Spark batch and streaming jobs for e-commerce behaviour analytics."""

from tillstream.session import build_session
from tillstream.sinks.tables import read_table
from tillstream.streaming.options import RunOptions

__all__ = ["RunOptions", "build_session", "read_table"]
