"""The dimension load as one lazily built plan over a folder of tables.

:class:`Replay` names every intermediate of the load (decoded messages,
envelopes, admitted changes, rule history, routed changes, outcomes, final
cells) as a DataFrame, built once on first use.  The report queries in this
package select from these; the store jobs write them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.functions.typed import utc_timestamp
from dimkeeper.operators import envelopes as env_ops
from dimkeeper.operators import rules as rule_ops
from dimkeeper.operators.fold import base_events, cell_events, fold_cells
from dimkeeper.operators.routing import route_changes, with_sink_state
from dimkeeper.session import new_work_dir
from dimkeeper.sources import changelog, rules as rule_src, store

DEFAULT_DATABASE = "shop"

# Materialized intermediates, shared by the queries of one session over the
# same inputs.  Keyed by session, inputs, options and step name.
_STAGED: dict[tuple, DataFrame] = {}


def _input_signature(spark: SparkSession, folder: str) -> tuple:
    """Identifies the inputs by their files' names, sizes and modification times, on
    any file system, so a changed input is staged again."""
    out = []
    for name in ("db_changes", "rule_changes", "rule_snapshot", "dim_cells"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            status = files.next()
            out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


@dataclass
class Replay:
    """The load over the tables of ``folder``.

    ``seq_below`` limits both the change log and the rule stream to records
    with a smaller seq (the state at a point of the log).  ``from_empty``
    starts from an empty store in which only the preloaded rules' tables exist.
    """

    spark: SparkSession
    folder: str
    database: str = DEFAULT_DATABASE
    seq_below: int | None = None
    from_empty: bool = False

    def _key(self, name: str, seq_below: int | None) -> tuple:
        # Parsing does not depend on what the store held before.
        from_empty = self.from_empty and name != "envelopes"
        return (id(self.spark), self.folder, self._signature, self.database, seq_below, from_empty, name)

    @cached_property
    def _signature(self) -> tuple:
        return _input_signature(self.spark, self.folder)

    def _stage(self, name: str, build) -> DataFrame:
        """Build a step once per session and inputs, and write it as Parquet.

        The table lies in the session's shared working folder and cuts the lineage:
        later plans read the columns they need instead of parsing JSON again, and the
        optimizer cannot copy the parse into every filter and projection.
        """
        key = self._key(name, self.seq_below)
        staged = _STAGED.get(key)
        if staged is None:
            path = f"{new_work_dir(self.spark, 'replay')}/{name}"
            build().write.parquet(path)
            staged = _STAGED[key] = self.spark.read.parquet(path)
        return staged

    # -- inputs ---------------------------------------------------------------
    def _bounded(self, df: DataFrame) -> DataFrame:
        return df if self.seq_below is None else df.where(F.col("seq") < F.lit(self.seq_below))

    @cached_property
    def raw_changes(self) -> DataFrame:
        return self._bounded(changelog.read_changelog(self.spark, self.folder))

    @cached_property
    def snapshot(self) -> DataFrame:
        return rule_src.read_rule_snapshot(self.spark, self.folder)

    @cached_property
    def rule_changes(self) -> DataFrame:
        return self._bounded(rule_src.read_rule_changes(self.spark, self.folder))

    @cached_property
    def dim_cells(self) -> DataFrame | None:
        return None if self.from_empty else store.read_dim_cells(self.spark, self.folder)

    # -- messages -------------------------------------------------------------
    @cached_property
    def decoded(self) -> DataFrame:
        """Distinct non-null messages, decoded."""
        return changelog.decoded_messages(self.raw_changes, distinct=True)

    @cached_property
    def envelopes(self) -> DataFrame:
        """Parsed distinct messages, materialized once. A part of the log is read from the whole parsed
        log where that exists."""
        whole = _STAGED.get(self._key("envelopes", None))
        if whole is not None:
            return self._bounded(whole)
        return self._stage("envelopes", self._parse)

    def _parse(self) -> DataFrame:
        return env_ops.parse_envelopes(self.decoded, keep=("arrived_at", "topic_partition", "topic_offset", "n_bytes"))

    @cached_property
    def parsed(self) -> DataFrame:
        """As ``envelopes``, but not written if no other report has done so: for a report that reads a few columns once."""
        staged = any(self._key("envelopes", upto) in _STAGED for upto in (None, self.seq_below))
        return self.envelopes if staged else self._parse()

    def admitted_from(self, envelopes: DataFrame) -> DataFrame:
        return env_ops.admitted_changes(envelopes, self.database)

    @cached_property
    def admitted(self) -> DataFrame:
        return self.admitted_from(self.envelopes)

    # -- rules ----------------------------------------------------------------
    @cached_property
    def images(self) -> DataFrame:
        return rule_ops.rule_images(self.rule_changes)

    @cached_property
    def validity(self) -> DataFrame:
        return rule_ops.rule_validity(self.snapshot, self.images)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return rule_ops.table_lifecycle(self.snapshot, self.images)

    @cached_property
    def sink_ranges(self) -> DataFrame:
        return rule_ops.sink_ranges(rule_ops.initial_sinks(self.dim_cells, self.snapshot), self.lifecycle)

    @cached_property
    def cuts(self) -> DataFrame:
        return rule_ops.sink_cuts(self.lifecycle)

    @cached_property
    def live_sinks(self) -> DataFrame:
        return rule_ops.sinks_at_end(self.sink_ranges, self.cuts)

    # -- routing --------------------------------------------------------------
    def route(self, changes: DataFrame, how: str = "inner", only: Column | None = None,
              keep: tuple[str, ...] = ()) -> DataFrame:
        return route_changes(changes, self.validity, how=how, only=only, keep=keep)

    @cached_property
    def routed_with_state(self) -> DataFrame:
        """Routed distinct changes with ``sink_exists``, materialized once."""
        return self._stage("routed", lambda: with_sink_state(
            self.route(self.admitted, keep=("arrived_at", "data", "table_name", "old")), self.sink_ranges))

    @cached_property
    def routed(self) -> DataFrame:
        """One row per routed distinct seq (see the routing operator)."""
        return self.routed_with_state.drop("sink_exists")

    # -- outcomes -------------------------------------------------------------
    @cached_property
    def outcomes(self) -> DataFrame:
        """Every distinct non-null message with what the load does with it:
        ``malformed``, ``bad_payload``, ``filtered``, ``unrouted``,
        ``missing_row_key``, ``no_sink`` or ``applied`` (the first that applies)."""
        env = self.envelopes.withColumn("_admitted", env_ops.admission(self.database))
        routed = self.route(env, how="left", only=env["_admitted"],
                            keep=("text", "is_object", "data_ok", "_admitted", "database", "table_name", "type",
                                  "arrived_at"))
        marked = with_sink_state(routed, self.sink_ranges)
        return self._stage("outcomes", lambda: marked.withColumn("outcome", self._outcome()).drop("_admitted"))

    @staticmethod
    def _outcome() -> Column:
        return (F.when(~F.col("is_object"), F.lit("malformed"))
                   .when(~F.col("data_ok"), F.lit("bad_payload"))
                   .when(~F.col("_admitted"), F.lit("filtered"))
                   .when(F.col("sink_table").isNull(), F.lit("unrouted"))
                   .when(F.col("row_key").isNull(), F.lit("missing_row_key"))
                   .when(~F.col("sink_exists"), F.lit("no_sink"))
                   .otherwise(F.lit("applied")))

    @cached_property
    def rejects(self) -> DataFrame:
        """``seq, reason, value`` of refused messages."""
        return (self.outcomes.where(F.col("outcome").isin("malformed", "bad_payload", "missing_row_key", "no_sink"))
                .select("seq", F.col("outcome").alias("reason"), F.col("text").alias("value")))

    # -- fold -----------------------------------------------------------------
    @cached_property
    def applied(self) -> DataFrame:
        """Routed changes with a row key whose table exists at their seq."""
        return self.routed_with_state.where(F.col("row_key").isNotNull() & F.col("sink_exists"))

    @cached_property
    def base_cells(self) -> DataFrame:
        if self.dim_cells is None:
            return self.spark.createDataFrame([], "sink_table string, row_key string, qualifier string, "
                                                  "value string, seq bigint")
        return base_events(self.dim_cells)

    @cached_property
    def final_cells(self) -> DataFrame:
        """``sink_table, row_key, qualifier, value, seq`` after the whole log
        (``seq`` is the write that set the cell, null if it predates the log)."""
        return self._stage("final_cells", lambda: fold_cells(
            base_events(self.base_cells).unionByName(cell_events(self.applied)), self.live_sinks))

    def seq_at(self, timestamp: str) -> int | None:
        """First seq of the log arriving at or after ``timestamp`` (UTC)."""
        row = (changelog.read_changelog(self.spark, self.folder)
               .where(F.col("arrived_at") >= utc_timestamp(timestamp))
               .agg(F.min("seq")).first())
        return row[0]
