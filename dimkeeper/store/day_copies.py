"""Dimension tables as they stood at the end of each day, without a copy for every day.

A table is stored again only on a day that changed its cells. Days that no change separates
share one copy, and a copy goes once no kept day needs it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.session import work_root
from dimkeeper.store.dimension_store import write_tables

CELL_SCHEMA = "row_key string, qualifier string, value string, sink_table string"


@dataclass(frozen=True)
class Copy:
    """What a table held from ``day`` on; ``day`` is null for the time before the first one."""

    day: dt.date | None
    n_rows: int = 0
    n_cells: int = 0
    digest: tuple[int, int] = (0, 0)


class DayCopies:
    """Copies below ``root``, a fresh folder. Only copies made by this object are ever removed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.days: dict[dt.date | None, dict[str, Copy]] = {}
        self._made: set[tuple[dt.date | None, str]] = set()

    def _folder(self, day: dt.date | None) -> str:
        return f"{self.root}/{day or 'before'}"

    def cells(self, day: dt.date | None, tables: set[str] | None = None) -> DataFrame:
        """``sink_table, row_key, qualifier, value`` at the end of ``day``, of all tables or some."""
        out = self.spark.createDataFrame([], CELL_SCHEMA)
        found: dict[dt.date | None, list[str]] = {}
        for table, copy in self.days[day].items():
            if copy.n_cells and (tables is None or table in tables):
                found.setdefault(copy.day, []).append(f"{self._folder(copy.day)}/sink_table={table}")
        for source, paths in found.items():
            out = out.unionByName(self.spark.read.schema(CELL_SCHEMA).option("basePath", self._folder(source)).parquet(*paths))
        return out.select("sink_table", "row_key", "qualifier", "value")

    def add(self, day: dt.date | None, changed: DataFrame, existing: set[str], touched: set[str], before: dt.date | None = None) -> None:
        """End ``day`` with the ``existing`` tables: ``changed`` holds all cells of the ``touched`` ones, and the
        others are as at the end of the day ``before``."""
        work_root(self.spark)
        changed = changed.select("sink_table", "row_key", "qualifier", "value").checkpoint()
        digest = [F.bit_xor(F.xxhash64("row_key", "qualifier", "value")), F.bit_xor(F.xxhash64("value", "row_key", "qualifier", F.lit(1)))]
        found = {r[0]: Copy(day, r[1], r[2], (r[3], r[4])) for r in changed.groupBy("sink_table").agg(
            F.countDistinct("row_key"), F.count("*"), *digest).collect()}
        last = self.days.get(before, {})
        now = {}
        for table in existing:
            new, old = found.get(table, Copy(day)), last.get(table)
            same = old is not None and (table not in touched or (old.n_cells, old.digest) == (new.n_cells, new.digest))
            now[table] = old if same else new
        stored = [t for t, copy in now.items() if copy.day == day and copy.n_cells]
        if stored:
            write_tables(changed.where(F.col("sink_table").isin(stored)), self._folder(day))
            self._made |= {(day, t) for t in stored}
        self.days[day] = now

    def keep_last(self, n_days: int) -> None:
        """Forget all but the last days, and remove the copies that none of these needs."""
        for day in list(self.days)[:-n_days]:
            del self.days[day]
        needed = {(copy.day, table) for tables in self.days.values() for table, copy in tables.items()}
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for day, table in self._made - needed:
            folder = path(f"{self._folder(day)}/sink_table={table}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._made &= needed

    def catalog(self) -> DataFrame:
        """One row per kept day and table, with the day whose copy holds it."""
        rows = [(day, t, copy.day, copy.n_rows, copy.n_cells) for day, tables in self.days.items() for t, copy in tables.items()]
        return self.spark.createDataFrame(rows, "day date, sink_table string, snapshot_day date, n_rows bigint, n_cells bigint")
