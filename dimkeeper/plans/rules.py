"""Reports over the routing-rule table: preload, change stream, history, lint.

The rule table is configuration (one row per source table and a short change
history), so these plans are small; they feed the routing of the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkeeper.functions.lists import raw_items
from dimkeeper.functions.json import parse_object
from dimkeeper.operators import rules as rule_ops
from dimkeeper.plans.replay import Replay
from dimkeeper.sources.rules import RULE_FIELDS, read_rule_changes, read_rule_snapshot


def rule_preload(spark: SparkSession, folder: str) -> DataFrame:
    """The rule table as read at start-up, bound by column name, ``op = 'r'``."""
    return read_rule_snapshot(spark, folder).select(*RULE_FIELDS, "op")


def rule_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The rule change stream as ordered rule images with their operation."""
    return rule_ops.rule_images(read_rule_changes(spark, folder)).select("seq", "op", *RULE_FIELDS)


def rule_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Validity ranges of the rules, for routing each change by the rule in
    force when it arrived."""
    return Replay(spark, folder).validity.select(
        "source_table", "from_seq", "to_seq", "has_rule", *RULE_FIELDS[1:])


def rule_state_final(spark: SparkSession, folder: str) -> DataFrame:
    """The rule in force per source table after the whole change stream."""
    r = Replay(spark, folder)
    return rule_ops.rule_state_final(r.snapshot, r.images).select(*RULE_FIELDS, "op", "last_seq")


def table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Creates, drops and empties of dimension tables caused by the rules."""
    return Replay(spark, folder).lifecycle.select("seq", "op", "sink_table", "action")


def rule_change_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule update, each field whose text changed; for the column list
    also the items added and removed."""
    rec = parse_object(F.col("value"), rule_ops.RULE_RECORD_SCHEMA)
    updates = (read_rule_changes(spark, folder).dropDuplicates(["seq"])
               .select("seq", rec.alias("r")).where(F.col("r.op") == "u"))
    empty = F.array().cast("array<string>")
    rows = []
    for field in RULE_FIELDS:
        old, new = F.col(f"r.before.{field}"), F.col(f"r.after.{field}")
        if field == "sink_columns":
            added = F.array_sort(F.array_except(F.coalesce(raw_items(new), empty), F.coalesce(raw_items(old), empty)))
            removed = F.array_sort(F.array_except(F.coalesce(raw_items(old), empty), F.coalesce(raw_items(new), empty)))
        else:
            added, removed = empty, empty
        rows.append(updates.where(~old.eqNullSafe(new)).select(
            "seq", F.col("r.after.source_table").alias("source_table"), F.lit(field).alias("field"),
            old.alias("old_value"), new.alias("new_value"), added.alias("added"), removed.alias("removed")))
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    return out


def rule_lint(spark: SparkSession, folder: str) -> DataFrame:
    """Rule versions whose settings silently lose data.

    Problems: ``blank_in_columns``, ``empty_column``, ``key_not_listed``,
    ``duplicate_column`` and ``shared_sink`` (another source's range with the
    same sink overlaps this one); ``detail`` is the smallest offending item,
    the key, or the smallest other source.
    """
    v = Replay(spark, folder).validity.where("has_rule")
    items = raw_items(F.col("sink_columns"))
    blanks = F.filter(items, lambda x: (x != "") & x.rlike(r"^\s|\s$"))
    dups = F.filter(F.array_distinct(items),
                    lambda x: F.size(F.filter(items, lambda y: y == x)) > 1)
    per_version = v.select(
        "source_table", "from_seq", "sink_table", "to_seq",
        F.array_min(blanks).alias("blank"),
        F.when(F.array_contains(items, ""), F.lit("")).alias("empty"),
        F.when(~F.coalesce(F.array_contains(items, F.col("sink_row_key")), F.lit(False)),
               F.col("sink_row_key")).alias("key_out"),
        F.array_min(dups).alias("dup"),
        F.coalesce(F.array_contains(items, F.col("sink_row_key")), F.lit(False)).alias("key_listed"),
    )
    problems = []
    for name, col, cond in [
        ("blank_in_columns", F.col("blank"), F.col("blank").isNotNull()),
        ("empty_column", F.col("empty"), F.col("empty").isNotNull()),
        ("key_not_listed", F.col("key_out"), ~F.col("key_listed")),
        ("duplicate_column", F.col("dup"), F.col("dup").isNotNull()),
    ]:
        problems.append(per_version.where(cond).select(
            "source_table", "from_seq", F.lit(name).alias("problem"), col.alias("detail")))
    a, b = v.alias("a"), v.alias("b")
    lo = F.lit(-(2 ** 63))
    hi = F.lit(2 ** 63 - 1)
    overlap = ((F.coalesce(F.col("a.from_seq"), lo) < F.coalesce(F.col("b.to_seq"), hi))
               & (F.coalesce(F.col("b.from_seq"), lo) < F.coalesce(F.col("a.to_seq"), hi)))
    shared = (a.join(b, (F.col("a.sink_table") == F.col("b.sink_table"))
                     & (F.col("a.source_table") != F.col("b.source_table")) & overlap)
              .groupBy(F.col("a.source_table").alias("source_table"), F.col("a.from_seq").alias("from_seq"))
              .agg(F.min(F.col("b.source_table")).alias("detail"))
              .select("source_table", "from_seq", F.lit("shared_sink").alias("problem"), "detail"))
    out = shared
    for df in problems:
        out = out.unionByName(df)
    return out


def preload_snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the start-up preload with the rule stream's initial snapshot."""
    images = rule_ops.rule_images(read_rule_changes(spark, folder))
    first_other = images.where(F.col("op") != "r").agg(F.min("seq")).first()[0]
    snap = images.where(F.col("op") == "r")
    if first_other is not None:
        snap = snap.where(F.col("seq") < F.lit(first_other))
    last = Window.partitionBy("source_table").orderBy(F.col("seq").desc())
    stream = (snap.withColumn("_n", F.row_number().over(last)).where("_n = 1")
              .select(*[F.col(f).alias("s_" + f) for f in RULE_FIELDS]))
    pre = read_rule_snapshot(spark, folder).select(*[F.col(f).alias("p_" + f) for f in RULE_FIELDS])
    both = pre.join(stream, F.col("p_source_table") == F.col("s_source_table"), "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col("p_" + f).eqNullSafe(F.col("s_" + f)), F.lit(f)) for f in RULE_FIELDS]),
        lambda x: x.isNotNull())
    status = (F.when(F.col("s_source_table").isNull(), F.lit("only_preload"))
              .when(F.col("p_source_table").isNull(), F.lit("only_stream"))
              .when(F.size(diffs) == 0, F.lit("same")).otherwise(F.lit("different")))
    return both.select(
        F.coalesce("p_source_table", "s_source_table").alias("source_table"), status.alias("status"),
        F.when(status == "different", diffs).otherwise(F.array().cast("array<string>")).alias("fields"))
