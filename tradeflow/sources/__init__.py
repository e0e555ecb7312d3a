"""Readers: landing tables, fetched response bodies, landed JSON, HTTP."""
from tradeflow.sources.tables import read_table

__all__ = [
    "read_table",
]
