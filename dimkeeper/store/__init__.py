"""Dimension store: versioned Parquet snapshots written batch by batch."""

from dimkeeper.store.day_copies import DayCopies
from dimkeeper.store.dimension_store import DimensionStore, write_tables

__all__ = ["DayCopies", "DimensionStore", "write_tables"]
