"""A dimension store kept as Parquet layers, one per batch.

Parquet tables cannot be updated in place. Each dimension table is therefore dealt
out over buckets by row key, and batch ``N`` writes, under ``<root>/batches/<N>/``:

* ``cells/sink_table=<t>/``: the cells that the batch wrote, sorted by bucket,
  ``bucket, row_key, qualifier, value, seq``, plus one ``qualifier``-null row per deleted row
  key (its tombstone, the seq of its last delete);
* ``rejects/``: the batch's refused messages, and rules that came too late;
* ``rules/`` and ``sinks/``: the rule history and the tables that existed
  before the log, saved so that a restart does not read the preload again;
* ``staged/``: the batch's parsed messages;
* ``scope/``: the newest message applied so far, and the first batch whose messages this one judged;
* ``catalog/``: one row per existing table with its family, its last drop or emptying, and
  the batches whose layers make up each of its buckets.

A change to one row writes one small file, whatever the size of the table.
Reading merges the layers. A bucket with MOST_LAYERS of them is merged by the next batch that
changes it, so each bucket is rewritten only now and then.

The catalog is written last; a batch counts as committed once its catalog
folder has Spark's ``_SUCCESS`` marker.  A batch reads only the latest
committed batch older than itself, so running a batch again (after a failure
mid-write, or a replay of a streaming micro-batch) writes the same files.

A rule change can arrive after data that it should have routed. The batch that
brings it then starts from the last snapshot older than the rule and applies the
staged messages since then again, so the result does not depend on how the inputs
are cut into batches. The store as it was before the log is kept in ``<root>/base``.
This takes every message ever read. With ``keep_batches``, messages and layers that only
older batches need are removed; a rule that comes later than that holds for the messages that
are left, and is reported among the rejects.

Each cell keeps the seq of the write that set it, and each deleted key its
tombstone, which makes merging order-insensitive: see
:mod:`dimkeeper.operators.fold`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimkeeper.operators import rules as rule_ops
from dimkeeper.operators.common import seq_or_min
from dimkeeper.operators.envelopes import admission, parse_envelopes
from dimkeeper.operators.fold import base_events, cell_events, fold_cells
from dimkeeper.operators.routing import route_changes, with_sink_state
from dimkeeper.sources.changelog import decoded_messages
from dimkeeper.sources.rules import RULE_FIELDS

CELL_SCHEMA = "sink_table string, row_key string, qualifier string, value string, seq bigint"
BASE_SCHEMA = "sink_table string, row_key string, family string, qualifier string, value string"
REJECT_SCHEMA = "seq bigint, reason string, value string"
IMAGE_SCHEMA = ("seq bigint, op string, source_table string, sink_table string, sink_columns string, "
                "sink_family string, sink_row_key string")
PRELOAD_SCHEMA = ("source_table string, sink_table string, sink_columns string, sink_family string, "
                  "sink_row_key string, op string")
REJECT_REASONS = ["malformed", "bad_payload", "missing_row_key", "no_sink"]
#: Reason under which a rule is reported that came after the messages it should have routed were removed.
LATE_RULE = "late_rule"

LAYER_SCHEMA = "bucket int, row_key string, qualifier string, value string, seq bigint, sink_table string"
CATALOG_SCHEMA = "sink_table string, family string, last_cut bigint, layers map<int, array<bigint>>"
#: Layers of a bucket from which on the next change merges them.
MOST_LAYERS = 8


def write_tables(cells: DataFrame, path: str) -> None:
    """Write one folder per dimension table. Rows are dealt out by key, so that no task writes a large table alone."""
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(cells.sparkSession.sparkContext.defaultParallelism))
    cells.repartition("sink_table", bucket).write.mode("overwrite").partitionBy("sink_table").parquet(path)


@dataclass
class BatchResult:
    batch_id: int
    touched: list[str]
    n_rejects: int


class DimensionStore:
    """Batches of changes folded into versioned dimension snapshots.

    ``buckets`` counts for a new store; an existing one keeps its own. ``keep_batches`` is the number of batches that a
    rule may come late; without it everything is kept. Only what this object wrote itself is ever removed.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "shop", buckets: int = 16,
                 keep_batches: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets
        self.keep_batches = keep_batches
        self._made: set[tuple[int, str]] = set()

    # -- layout -----------------------------------------------------------------
    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/batches/{batch_id:020d}"

    def _part(self, batch_id: int, name: str) -> str:
        return f"{self._batch_dir(batch_id)}/{name}"

    def _file_system(self, folder: str):
        """Hadoop's file system API and path of a folder."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _is_written(self, folder: str) -> bool:
        fs, marker = self._file_system(f"{folder}/_SUCCESS")
        return fs.exists(marker)

    def _batches(self) -> Iterator[int]:
        """Committed batch ids, newest first."""
        fs, base = self._file_system(f"{self.root}/batches")
        names = [status.getPath().getName() for status in fs.listStatus(base)] if fs.exists(base) else []
        for name in sorted(filter(str.isdigit, names), reverse=True):
            if self._is_written(self._part(int(name), "catalog")):
                yield int(name)

    def last_committed(self, before: int | None = None) -> int | None:
        return next((i for i in self._batches() if before is None or i < before), None)

    def _scope(self, batch_id: int) -> Row:
        return self.spark.read.parquet(self._part(batch_id, "scope")).first()

    def newest_seq(self) -> int | None:
        """The newest message applied so far."""
        last = self.last_committed()
        return None if last is None else self._scope(last)["max_seq"]

    def _snapshot_before(self, seq: int | None, latest: int | None) -> int | None:
        """The last snapshot that holds no message newer than ``seq``, null if only the store before the log does.

        If that one is no longer kept, the oldest that is.
        """
        found = latest
        while found is not None and seq is not None:
            scope = self._scope(found)
            if scope["max_seq"] is None or scope["max_seq"] < seq:
                break
            older = self.last_committed(before=scope["first_batch"])
            if not self._is_written(f"{self.root}/base" if older is None else self._part(older, "staged")):
                break
            found = older
        return found

    # -- reading ------------------------------------------------------------------
    def catalog(self, batch_id: int | None = None) -> DataFrame:
        """``sink_table, family, last_cut, layers`` of every existing table; ``layers`` lists the batches of each bucket."""
        b = self.last_committed() if batch_id is None else batch_id
        if b is None:
            return self.spark.createDataFrame([], CATALOG_SCHEMA)
        return self.spark.read.parquet(self._part(b, "catalog"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("row_key"), F.lit(self.buckets)).cast("int")

    def _layers(self, wanted: dict[tuple[str, int], list[int]]) -> DataFrame:
        """Rows of all layers of some buckets of tables, tombstones included."""
        by_batch: dict[int, dict[str, list[int]]] = {}
        for (sink, bucket), batches in wanted.items():
            for b in batches:
                by_batch.setdefault(b, {}).setdefault(sink, []).append(bucket)
        out = self.spark.createDataFrame([], CELL_SCHEMA)
        for b, places in sorted(by_batch.items()):
            # Spark lists only the folders of these tables, and skips the blocks of other buckets.
            mine = reduce(Column.__or__, ((F.col("sink_table") == sink) & F.col("bucket").isin(own) for sink, own in places.items()))
            out = out.unionByName(self.spark.read.schema(LAYER_SCHEMA).parquet(self._part(b, "cells")).where(mine).drop("bucket"))
        return out

    def cells(self, batch_id: int | None = None) -> DataFrame:
        """``sink_table, row_key, qualifier, value, seq`` of every existing table."""
        tables = self.catalog(batch_id).collect()
        live = self.spark.createDataFrame([(t["sink_table"], t["last_cut"]) for t in tables], "sink_table string, last_cut bigint")
        buckets = {(t["sink_table"], b): batches for t in tables for b, batches in t["layers"].items()}
        merged = fold_cells(self._layers({at: batches for at, batches in buckets.items() if len(batches) > 1}), live)
        # A bucket with one layer needs no merge, only the writes since its table was last emptied.
        alone = self._layers({at: batches for at, batches in buckets.items() if len(batches) == 1}).join(F.broadcast(live), "sink_table")
        alone = alone.where(F.col("qualifier").isNotNull() & (F.col("last_cut").isNull() | (seq_or_min(F.col("seq")) > F.col("last_cut"))))
        return merged.unionByName(alone.drop("last_cut"))

    def table_sizes(self, batch_id: int | None = None) -> DataFrame:
        """``sink_table, n_rows, n_cells`` of every existing table, empty ones included."""
        sizes = self.cells(batch_id).groupBy("sink_table").agg(F.countDistinct("row_key").alias("n_rows"), F.count("*").alias("n_cells"))
        return self.catalog(batch_id).select("sink_table").join(sizes, "sink_table", "left").fillna(0, ["n_rows", "n_cells"])

    def rejects(self) -> DataFrame:
        """Rejects of all committed batches, each seq once."""
        paths, next_id = [], None
        for i in self._batches():
            if next_id is None or i < next_id:
                paths.append(self._part(i, "rejects"))
                next_id = self._scope(i)["first_batch"]
        if not paths:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return self.spark.read.schema(REJECT_SCHEMA).parquet(*paths).dropDuplicates(["seq"])

    # -- one batch ------------------------------------------------------------------
    def run_batch(self, batch_id: int, changes: DataFrame, rule_changes: DataFrame,
                  preload: DataFrame | None = None, base_cells: DataFrame | None = None,
                  after_cells_written=None) -> BatchResult:
        """Apply one batch of raw change-log rows and raw rule-change rows.

        ``changes`` may also be messages that :func:`parse_envelopes` has read already.
        ``preload`` (the rule table read at start-up) and ``base_cells`` (the
        store before the log, cell per row) are used only when no batch has
        been committed yet; later batches reuse the saved rules and tables.
        ``after_cells_written`` is called between writing the tables and
        committing the catalog (for monitoring, or to test recovery).
        """
        spark = self.spark
        latest = self.last_committed(before=batch_id)
        if latest is None:
            if preload is None:
                raise ValueError("the first batch needs the rule preload")
            saved_preload = preload.select(*RULE_FIELDS, "op")
            initial = rule_ops.initial_sinks(base_cells, preload)
            saved_images = spark.createDataFrame([], IMAGE_SCHEMA)
            if base_cells is None:
                base_cells = spark.createDataFrame([], BASE_SCHEMA)
            base_cells.select("sink_table", "row_key", "family", "qualifier", "value").write.mode("overwrite").parquet(
                f"{self.root}/base")
            self._made.add((-1, "base"))
        else:
            self.buckets = self._scope(latest)["buckets"]
            saved_preload = spark.read.parquet(self._part(latest, "rules/preload"))
            saved_images = spark.read.parquet(self._part(latest, "rules/images"))
            initial = spark.read.parquet(self._part(latest, "sinks"))

        arrived = rule_ops.rule_images(rule_changes).join(saved_images.select("seq"), "seq", "left_anti").cache()
        images = saved_images.unionByName(arrived).cache()
        # Where the new rules are older than data applied before, go back to the last snapshot before them.
        prev = self._snapshot_before(arrived.agg(F.min("seq")).first()[0], latest)
        again = [i for i in self._batches() if i < batch_id and (prev is None or i > prev)]
        prev_catalog = [] if prev is None else spark.read.parquet(self._part(prev, "catalog")).collect()
        known = spark.createDataFrame([], IMAGE_SCHEMA) if prev is None else spark.read.parquet(
            self._part(prev, "rules/images"))
        new_images = images.join(known.select("seq"), "seq", "left_anti").cache()
        validity = rule_ops.rule_validity(saved_preload, images).cache()
        lifecycle = rule_ops.table_lifecycle(saved_preload, images).cache()
        ranges = rule_ops.sink_ranges(initial, lifecycle).cache()
        cuts = rule_ops.sink_cuts(lifecycle)
        live = rule_ops.sinks_at_end(ranges, cuts).cache()

        # The batch is parsed once and staged as Parquet: later steps read the
        # parsed columns instead of re-running the JSON parse in every filter
        # and projection, and the lineage back to the raw log is cut.
        staged_path = self._part(batch_id, "staged")
        parsed = changes if "is_object" in changes.columns else parse_envelopes(decoded_messages(changes, distinct=False), keep=())
        (parsed
         .select("seq", "text", "is_object", "data_ok", "database", "table_name", "type", "data")
         .write.mode("overwrite").parquet(staged_path))
        messages = spark.read.parquet(staged_path, *[self._part(i, "staged") for i in again])
        env = messages.withColumn("_admitted", admission(self.database))
        routed = with_sink_state(route_changes(env, validity, how="left", only=F.col("_admitted"),
                                               keep=("text", "is_object", "data_ok", "_admitted")), ranges)
        outcome = (F.when(~F.col("is_object"), F.lit("malformed"))
                   .when(~F.col("data_ok"), F.lit("bad_payload"))
                   .when(~F.col("_admitted"), F.lit("filtered"))
                   .when(F.col("sink_table").isNull(), F.lit("unrouted"))
                   .when(F.col("row_key").isNull(), F.lit("missing_row_key"))
                   .when(~F.col("sink_exists"), F.lit("no_sink"))
                   .otherwise(F.lit("applied")))
        staged = (routed.withColumn("outcome", outcome)
                  .where(~F.col("outcome").isin("filtered", "unrouted"))
                  .select("seq", "sink_table", "row_key", "op_type", "cols", "outcome", "text")
                  .persist(StorageLevel.MEMORY_AND_DISK))

        rejects = (staged.where(F.col("outcome").isin(REJECT_REASONS))
                   .select("seq", F.col("outcome").alias("reason"), F.col("text").alias("value"))
                   .dropDuplicates(["seq"]))
        horizon = None if prev is None else self._scope(prev)["max_seq"]
        late = arrived.where(F.col("seq") < F.lit(horizon)).select(
            "seq", F.lit(LATE_RULE).alias("reason"), F.concat_ws(" ", "op", "source_table", "sink_table").alias("value"))
        rejects.unionByName(late).write.mode("overwrite").parquet(self._part(batch_id, "rejects"))

        applied = staged.where(F.col("outcome") == "applied")
        events = cell_events(applied)
        live_rows = {r["sink_table"]: r["last_cut"] for r in live.collect()}
        prev_by_sink = {r["sink_table"]: r for r in prev_catalog}
        # What this batch writes: the changed cells, on the first batch also the store before the log, and the older
        # layers of changed buckets that have too many.
        if prev is None:
            base = spark.read.parquet(f"{self.root}/base")
            full, stored = {}, base_events(base)
        else:
            changed = {(r[0], r[1]) for r in applied.select("sink_table", self._bucket()).distinct().collect()}
            full = {(sink, b): batches for sink, old in prev_by_sink.items() for b, batches in old["layers"].items()
                    if (sink, b) in changed and len(batches) >= MOST_LAYERS}
            stored = self._layers(full)
        folded = fold_cells(stored.unionByName(events), live, keep_tombstones=True).withColumn("bucket", self._bucket())
        cells_path = self._part(batch_id, "cells")
        (folded.hint("rebalance", F.col("sink_table"), F.col("bucket")).sortWithinPartitions("sink_table", "bucket")
         .write.mode("overwrite").partitionBy("sink_table").parquet(cells_path))
        if after_cells_written is not None:
            after_cells_written(batch_id)

        written = {(r[0], r[1]) for r in spark.read.schema(LAYER_SCHEMA).parquet(cells_path)
                   .select("sink_table", "bucket").distinct().collect()}
        families = {r["sink_table"]: r["fam"] for r in lifecycle.where(F.col("action") != "drop").groupBy("sink_table")
                    .agg(F.max_by("sink_family", F.coalesce("seq", F.lit(-(2 ** 63)))).alias("fam")).collect()}
        if prev is None:
            for r in base.groupBy("sink_table").agg(F.min("family").alias("fam")).collect():
                families.setdefault(r["sink_table"], r["fam"])
        catalog = []
        for sink in sorted(live_rows):
            old = prev_by_sink.get(sink)
            layers = {b: batches for b, batches in (old["layers"] if old else {}).items() if (sink, b) not in full}
            for b in (b for table, b in written if table == sink):
                layers[b] = [*layers.get(b, []), batch_id]
            catalog.append((sink, families.get(sink) or (old["family"] if old else None), live_rows[sink], layers))

        saved_preload.write.mode("overwrite").parquet(self._part(batch_id, "rules/preload"))
        images.select(*IMAGE_SCHEMA_COLUMNS).write.mode("overwrite").parquet(self._part(batch_id, "rules/images"))
        initial.select("sink_table").write.mode("overwrite").parquet(self._part(batch_id, "sinks"))
        newest = [messages.agg(F.max("seq")).first()[0], None if latest is None else self._scope(latest)["max_seq"]]
        (spark.createDataFrame([(max((s for s in newest if s is not None), default=None), min([*again, batch_id]), self.buckets)],
                               "max_seq bigint, first_batch bigint, buckets int")
         .coalesce(1).write.mode("overwrite").parquet(self._part(batch_id, "scope")))
        spark.createDataFrame(catalog, CATALOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self._part(batch_id, "catalog"))
        self._made |= {(batch_id, "staged")} | {(batch_id, f"cells/sink_table={sink}") for sink, _ in written}
        n_rejects = rejects.count()
        for df in (arrived, new_images, images, validity, lifecycle, ranges, live, staged):
            df.unpersist()
        if self.keep_batches is not None:
            self._retire()
        return BatchResult(batch_id, sorted({sink for sink, _ in written}), n_rejects)

    def _retire(self) -> None:
        """Remove messages and layers that none of the last batches needs. The newest two batches always stay, since
        the newest may be run again."""
        batches = list(self._batches())
        kept = batches[: max(1, self.keep_batches) + 1]
        needed = {(b, "staged") for b in kept}
        for b in kept:
            needed |= {(made, f"cells/sink_table={t['sink_table']}")
                       for t in self.catalog(b).collect() for layers in t["layers"].values() for made in layers}
        if len(kept) == len(batches):
            needed.add((-1, "base"))
        for b, part in self._made - needed:
            fs, folder = self._file_system(f"{self.root}/base" if b < 0 else self._part(b, part))
            fs.delete(folder, True)
        self._made &= needed


IMAGE_SCHEMA_COLUMNS = ["seq", "op", "source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key"]
