"""Dimension tables after (or during) the replay, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.functions.lists import column_items
from dimkeeper.functions.typed import strict_date, strict_decimal, strict_int, strict_long, strict_timestamp
from dimkeeper.operators.common import SEQ_MIN, broadcast_if_small, seq_or_min
from dimkeeper.operators.fold import CELL_COLUMNS, base_events, cell_events, fold_cells
from dimkeeper.operators.ordered import count_after_last, with_neighbour
from dimkeeper.operators.versions import LOOK_UP, row_states, row_versions
from dimkeeper.operators.routing import route_changes
from dimkeeper.operators.rules import rule_state_final
from dimkeeper.plans.replay import DEFAULT_DATABASE, Replay
from dimkeeper.sources.rules import RULE_FIELDS
from dimkeeper.sources.store import read_dim_cells

CELLS = ["sink_table", "row_key", "qualifier", "value"]

# Default point of the log for the state-at-a-point report (UTC).
DEFAULT_AS_OF = "2026-03-05 12:00:00"


def dim_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells as one row per table and key: the shape upserts merge into."""
    cells = read_dim_cells(spark, folder).dropDuplicates(["sink_table", "row_key", "qualifier"])
    return (cells.groupBy("sink_table", "row_key")
            .agg(F.min("family").alias("family"),
                 F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cols"))
            .select("sink_table", "row_key", "family", "cols", F.size("cols").alias("n_cells")))


def final_cells(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every dimension cell at the end of the log, starting from the store."""
    return Replay(spark, folder, database=database).final_cells.select(*CELLS)


def dim_sync_from_empty(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """First deployment: the whole log into an empty store (only the
    preloaded rules' tables exist at the start)."""
    return Replay(spark, folder, database=database, from_empty=True).final_cells.select(*CELLS)


def dim_sync_rejects(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Messages the load refuses, with the first reason that applies."""
    return Replay(spark, folder, database=database).rejects


def reject_summary(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rejected messages per reason and source table."""
    out = Replay(spark, folder, database=database).outcomes.where(
        F.col("outcome").isin("malformed", "bad_payload", "missing_row_key", "no_sink"))
    return out.groupBy(F.col("outcome").alias("reason"), "table_name").agg(
        F.count(F.lit(1)).alias("n_rejects"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def dim_table_catalog(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Dimension tables existing at the end, with family and row count."""
    r = Replay(spark, folder, database=database)
    created = (r.lifecycle.where(F.col("action") != "drop")
               .groupBy("sink_table")
               .agg(F.max_by("sink_family", seq_or_min(F.col("seq"))).alias("rule_family")))
    stored = read_dim_cells(spark, folder).groupBy("sink_table").agg(F.min("family").alias("cell_family"))
    rows = r.final_cells.groupBy("sink_table").agg(F.countDistinct("row_key").alias("n_rows"))
    return (r.live_sinks.select("sink_table")
            .join(created, "sink_table", "left").join(stored, "sink_table", "left").join(rows, "sink_table", "left")
            .select("sink_table", F.coalesce("rule_family", "cell_family").alias("family"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def dim_as_of(spark: SparkSession, folder: str, seq_bound: int | None = None,
              database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every dimension table as it stood just before ``seq_bound`` (default:
    the first message arriving at or after 2026-03-05 12:00 UTC)."""
    if seq_bound is None:
        seq_bound = Replay(spark, folder).seq_at(DEFAULT_AS_OF)
    return Replay(spark, folder, database=database, seq_below=seq_bound).final_cells.select(*CELLS)


def dim_cell_diff(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Cell-by-cell comparison of the store before the log and after it."""
    before = read_dim_cells(spark, folder).select(
        "sink_table", "row_key", "qualifier", F.col("value").alias("old_value")).dropDuplicates(
        ["sink_table", "row_key", "qualifier"])
    after = Replay(spark, folder, database=database).final_cells.select(
        "sink_table", "row_key", "qualifier", F.col("value").alias("new_value"))
    both = before.join(after, ["sink_table", "row_key", "qualifier"], "full")
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("new_value").isNull(), F.lit("removed"))
              .when(F.col("old_value") != F.col("new_value"), F.lit("changed")))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "sink_table", "row_key", "qualifier", "change", "old_value", "new_value")


def _wide(cells: DataFrame, sink: str, columns: list[str]) -> DataFrame:
    rows = cells.where(F.col("sink_table") == sink)
    return rows.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == c, F.col("value"))).alias(c) for c in columns])


# Stored columns of the user dimension, in export order.
USER_COLUMNS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday",
                "gender", "create_time", "operate_time", "status"]
# Stored columns of the product dimension, in export order.
SKU_COLUMNS = ["id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "category3_id", "is_sale",
               "create_time", "stock"]


def user_dim_export(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The final user dimension as a typed wide table."""
    w = _wide(Replay(spark, folder, database=database).final_cells, "dim_user_info", USER_COLUMNS)
    return w.select(
        "row_key", strict_long(F.col("id")).alias("id"), "login_name", "nick_name", "name", "phone_num", "email",
        strict_int(F.col("user_level")).alias("user_level"), strict_date(F.col("birthday")).alias("birthday"),
        "gender", strict_timestamp(F.col("create_time")).alias("create_time"),
        strict_timestamp(F.col("operate_time")).alias("operate_time"), "status")


def sku_dim_export(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The final product dimension as a typed wide table; prices stay exact."""
    w = _wide(Replay(spark, folder, database=database).final_cells, "dim_sku_info", SKU_COLUMNS)
    return w.select(
        "row_key", strict_long(F.col("id")).alias("id"), strict_long(F.col("spu_id")).alias("spu_id"),
        strict_decimal(F.col("price"), 38, 2).alias("price"), "sku_name", "sku_desc",
        strict_decimal(F.col("weight"), 38, 3).alias("weight"), strict_long(F.col("tm_id")).alias("tm_id"),
        strict_long(F.col("category3_id")).alias("category3_id"), strict_int(F.col("is_sale")).alias("is_sale"),
        strict_timestamp(F.col("create_time")).alias("create_time"), strict_long(F.col("stock")).alias("stock"))


def _next_cut(cuts: DataFrame) -> DataFrame:
    return broadcast_if_small(cuts)


def emptied_by_rules(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rows each rule change threw away by dropping or emptying a table.

    Each applied write or delete (and each stored row) belongs to the
    interval that ends at the next cut of its table; a row is held at a cut
    when its last write in that interval is newer than its last delete.
    """
    r = Replay(spark, folder, database=database)
    cuts = _next_cut(r.cuts)
    applied = r.applied.select("sink_table", "row_key", "seq", (F.col("op_type") == "delete").alias("is_delete"))
    base = r.base_cells.select("sink_table", "row_key").distinct().select(
        "sink_table", "row_key", F.lit(None).cast("bigint").alias("seq"), F.lit(False).alias("is_delete"))
    events = applied.unionByName(base).join(cuts, "sink_table")
    at_cut = events.withColumn(
        "cut", F.try_element_at(F.filter("cuts", lambda c: c > seq_or_min(F.col("seq"))), F.lit(1))).where(F.col("cut").isNotNull())
    per_key = at_cut.groupBy("sink_table", "cut", "row_key").agg(
        F.max(F.when(~F.col("is_delete"), seq_or_min(F.col("seq")))).alias("last_put"),
        F.max(F.when(F.col("is_delete"), F.col("seq"))).alias("last_delete"))
    held = (per_key.where(F.col("last_put").isNotNull()
                          & (F.col("last_delete").isNull() | (F.col("last_put") > F.col("last_delete"))))
            .groupBy("sink_table", "cut").agg(F.count(F.lit(1)).alias("rows_lost")))
    lost = r.lifecycle.where(F.col("action").isin("drop", "recreate") & F.col("seq").isNotNull()).select(
        "seq", "op", "sink_table")
    return (lost.join(held, (lost["sink_table"] == held["sink_table"]) & (lost["seq"] == held["cut"]), "left")
            .select(lost["seq"], lost["op"], lost["sink_table"],
                    F.coalesce(held["rows_lost"], F.lit(0)).cast("bigint").alias("rows_lost")))


def stale_cells(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Final cells that kept an old value while later changes sent null for
    the column (or left it out).

    A later routed put of the row cannot hold the column (it would have
    become the cell's write), so every later put counts; those sending the
    column as explicit null are counted apart.
    """
    r = Replay(spark, folder, database=database)
    cells = r.final_cells
    puts = r.routed.where(F.col("row_key").isNotNull() & (F.col("op_type") != "delete"))
    last_put = puts.groupBy("sink_table", "row_key").agg(F.max("seq").alias("last_put"))
    stale = (cells.join(last_put, ["sink_table", "row_key"])
             .where(F.col("last_put") > seq_or_min(F.col("seq"))))
    cell = ["sink_table", "row_key", "qualifier"]
    nulls = puts.select("sink_table", "row_key", F.explode(F.map_keys(F.map_filter("data", lambda k, v: v.isNull())))
                        .alias("qualifier"), "seq", F.lit(False).alias("sets"))
    writes = stale.select(*cell, seq_or_min(F.col("seq")).alias("seq"), F.lit(True).alias("sets"))
    counted = count_after_last(nulls.unionByName(writes), cell, "seq", F.col("sets"))
    return stale.join(counted, cell).select(*cell, "value", F.col("seq").alias("set_seq"), F.col("n_after").alias("n_null_after"))


def upserts_without_insert(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Per table: updates that created rows never inserted, and deletes of
    rows that did not exist, judged against the state just before each change.

    The previous event of each row comes from the order-preserving neighbour
    operator, so a hot row is never gathered in one task.
    """
    r = Replay(spark, folder, database=database)
    applied = r.applied.select("sink_table", "row_key", "seq", "op_type")
    base = r.base_cells.select("sink_table", "row_key").distinct().select(
        "sink_table", "row_key", F.lit(SEQ_MIN).cast("bigint").alias("seq"), F.lit("stored").alias("op_type"))
    events = applied.unionByName(base)
    prev = with_neighbour(events, ["sink_table", "row_key"], "seq", ["op_type"], direction="prev")
    cuts = broadcast_if_small(r.cuts)
    marked = prev.join(cuts, "sink_table", "left").where(F.col("op_type") != "stored")
    cut_between = F.coalesce(F.exists(F.coalesce("cuts", F.array().cast("array<bigint>")),
                                      lambda c: (c > F.col("prev_seq")) & (c < F.col("seq"))), F.lit(False))
    had_row = F.col("prev_op_type").isNotNull() & (F.col("prev_op_type") != "delete") & ~cut_between
    is_delete = F.col("op_type") == "delete"
    return marked.groupBy("sink_table").agg(
        F.count(F.lit(1)).alias("n_applied"),
        F.count(F.when(~is_delete & ~had_row & F.col("op_type").isin("insert", "bootstrap-insert"), 1))
        .alias("n_created_by_insert"),
        F.count(F.when(~is_delete & ~had_row & (F.col("op_type") == "update"), 1)).alias("n_created_by_update"),
        F.count(F.when(is_delete & ~had_row, 1)).alias("n_delete_absent"))


def bootstrap_reconciliation(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rows re-sent by table bootstraps against the store before the log."""
    r = Replay(spark, folder, database=database)
    boots = (r.routed.where((F.col("op_type") == "bootstrap-insert") & F.col("row_key").isNotNull())
             .groupBy("sink_table", "row_key").agg(F.max_by("cols", "seq").alias("cols")))
    sent = boots.select("sink_table", "row_key", F.explode("cols").alias("qualifier", "bootstrap_value"))
    stored = (read_dim_cells(spark, folder).dropDuplicates(["sink_table", "row_key", "qualifier"])
              .join(boots.select("sink_table", "row_key"), ["sink_table", "row_key"], "left_semi")
              .select("sink_table", "row_key", "qualifier", F.col("value").alias("store_value")))
    both = sent.join(stored, ["sink_table", "row_key", "qualifier"], "full")
    status = (F.when(F.col("store_value").isNull(), F.lit("missing_in_store"))
              .when(F.col("bootstrap_value").isNull(), F.lit("missing_in_bootstrap"))
              .when(F.col("store_value") != F.col("bootstrap_value"), F.lit("different")))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "sink_table", "row_key", "qualifier", "status", "store_value", "bootstrap_value")


def _row_events(r: Replay) -> DataFrame:
    """Stored rows, then every applied change, as events on whole rows."""
    stored = (r.base_cells.groupBy("sink_table", "row_key", "qualifier").agg(F.max("value").alias("value"))
              .groupBy("sink_table", "row_key")
              .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cols")))
    return stored.select("sink_table", "row_key", F.lit(SEQ_MIN).cast("bigint").alias("seq"),
                         F.lit("stored").alias("op_type"), "cols", F.lit(None).cast("string").alias("note")).unionByName(
        r.applied.select("sink_table", "row_key", "seq", "op_type", "cols", F.lit(None).cast("string").alias("note")))


def dim_row_versions(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every version of each dimension row with the seq range in which it held, for point-in-time joins.

    Rows stored before the log start with ``valid_from`` null; ``valid_to`` is null if the version lasts.
    """
    r = Replay(spark, folder, database=database)
    versions = row_versions(_row_events(r), r.cuts)
    return versions.withColumn("valid_from", F.when(F.col("valid_from") > SEQ_MIN, F.col("valid_from")))


def order_lines_with_sku_as_of(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Each new order line with the name and price its product had when the line arrived.

    Lines are read in one ordered scan with the changes of the products. A join on the product would pair every
    line of a popular product with all of its versions.
    """
    r = Replay(spark, folder, database=database)
    used = F.array(F.lit("sku_name"), F.lit("price"), F.lit("id"))
    products = _row_events(r).where(F.col("sink_table") == "dim_sku_info").withColumn(
        "cols", F.map_filter("cols", lambda k, v: F.array_contains(used, k)))
    lines = r.envelopes.where((F.col("database") == database) & (F.col("table_name") == "order_detail")
                              & (F.col("type") == "insert") & F.col("data_ok")).select(
        F.lit("dim_sku_info").alias("sink_table"), F.try_element_at("data", F.lit("sku_id")).alias("row_key"), "seq",
        F.lit(LOOK_UP).alias("op_type"), F.lit(None).cast("map<string,string>").alias("cols"),
        F.try_element_at("data", F.lit("order_id")).alias("note"))
    seen = row_states(products.unionByName(lines), r.cuts).where(F.col("op_type") == LOOK_UP)
    return seen.select("seq", F.col("note").alias("order_id"), F.col("row_key").alias("sku_id"),
                       F.try_element_at("cols", F.lit("sku_name")).alias("sku_name"),
                       F.try_element_at("cols", F.lit("price")).alias("price"))


def restored_cells(r: Replay) -> DataFrame:
    """Cells that the final rules would have kept, had they held from the start, and that the tables now lack."""
    rules = rule_state_final(r.snapshot, r.images).cache()
    listed = rules.select("sink_table", F.explode(column_items(F.col("sink_columns"))).alias("qualifier")).distinct()
    stored = base_events(read_dim_cells(r.spark, r.folder)).join(
        broadcast_if_small(listed), ["sink_table", "qualifier"], "left_semi")
    always = rules.select(*RULE_FIELDS, F.lit(None).cast("bigint").alias("from_seq"),
                          F.lit(None).cast("bigint").alias("to_seq"), F.lit(True).alias("has_rule"))
    changes = route_changes(r.admitted, always).where(F.col("row_key").isNotNull())
    uncut = rules.select("sink_table", F.lit(None).cast("bigint").alias("last_cut")).distinct()
    kept = fold_cells(stored.select(*CELL_COLUMNS).unionByName(cell_events(changes)), uncut)
    return kept.join(r.final_cells, ["sink_table", "row_key", "qualifier"], "left_anti").select(*CELLS)
