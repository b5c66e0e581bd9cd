"""Stored dimension cells, one row per (table, row key, column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.sources.tables import read_table


def read_dim_cells(spark: SparkSession, folder: str) -> DataFrame:
    """``sink_table, row_key, family, qualifier, value, cell_ts`` of the store."""
    return read_table(spark, folder, "dim_cells")
