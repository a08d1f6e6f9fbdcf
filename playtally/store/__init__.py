"""Parquet tables with atomic writes, and the store built on them."""

from playtally.store.layout import Store
from playtally.store.table import Table

__all__ = ["Store", "Table"]
