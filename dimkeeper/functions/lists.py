"""Comma-separated column lists of routing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_items(columns: Column) -> Column:
    """Items of the list split on ',' exactly, empty items included."""
    return F.split(columns, ",", -1)


def column_items(columns: Column) -> Column:
    """Items a payload field can match: split on ',' with no trimming; empty
    items match nothing and are dropped."""
    return F.filter(raw_items(columns), lambda x: x != "")
