"""Streaming jobs over the change log and the rule stream.

Each function takes streaming DataFrames (from a Kafka topic or a folder of
files, see :mod:`dimkeeper.sources`) plus output and checkpoint paths, and
returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.  The
checkpoint makes every job resume where it stopped, under its job name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimkeeper.functions.typed import strict_decimal
from dimkeeper.operators.common import spread
from dimkeeper.operators.envelopes import admission, parse_envelopes
from dimkeeper.operators.ordered import with_position
from dimkeeper.sources.changelog import decoded_messages
from dimkeeper.store import DimensionStore

# Redelivered copies of a message carry the same broker time, so duplicates
# need to be remembered only briefly; the watermark bounds that state.
DEDUP_DELAY = "10 minutes"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def landed_changelog(changes: DataFrame) -> DataFrame:
    """Decoded, non-null messages, each seq once (bounded dedup state)."""
    decoded = decoded_messages(changes, distinct=False)
    return (decoded.withWatermark("arrived_at", DEDUP_DELAY)
            .dropDuplicatesWithinWatermark(["seq"])
            .select("seq", "topic_partition", "topic_offset", "arrived_at", "text"))


def changelog_ingest_query(changes: DataFrame, table_path: str, checkpoint: str, name: str = "changelog_ingest",
                           available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append the decoded change log to a raw Parquet table."""
    writer = (landed_changelog(changes).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, available_now, interval).start()


def change_rate_windows(changes: DataFrame, database: str = "shop", window: str = "1 minute",
                        lateness: str = DEDUP_DELAY) -> DataFrame:
    """Per one-minute arrival window and source table: messages and admitted ones.

    Topic partitions are read at different speeds, so a window waits ``lateness``
    for slower ones; it is emitted once, when the watermark passes its end.  The watermark
    is taken before null messages are dropped, so a null heartbeat message
    advances it (and closes the last windows) without being counted.
    """
    distinct = changes.withWatermark("arrived_at", lateness).dropDuplicatesWithinWatermark(["seq"])
    env = parse_envelopes(decoded_messages(distinct, distinct=False), keep=("arrived_at",))
    counted = env.select(F.window("arrived_at", window).alias("w"),
                         F.when(F.col("is_object"), F.col("table_name")).alias("table_name"),
                         admission(database).alias("admitted"))
    return (counted.groupBy("w", "table_name")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count(F.when(F.col("admitted"), 1)).alias("n_admitted"))
            .select(F.col("w.start").alias("window_start"), "table_name", "n_messages", "n_admitted"))


def change_rate_windows_query(changes: DataFrame, table_path: str, checkpoint: str, database: str = "shop",
                              name: str = "change_rate_windows", available_now: bool = False,
                              interval: str | None = None) -> StreamingQuery:
    writer = (change_rate_windows(changes, database).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, available_now, interval).start()


def may_name(table: str) -> Column:
    """False only for messages that cannot be of ``table``: a quick look at the text before it is parsed.

    JSON writes a name either as it is or with ``\\u`` escapes.
    """
    return F.contains("text", F.lit(table)) | F.contains("text", F.lit("\\u"))


def paid_order_lines(changes: DataFrame, database: str = "shop") -> DataFrame:
    """Each payment with each line of its order, whichever arrived first.

    A line may be paid at any later time, so every message waits in the join's state for good; on a large log keep
    that state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    def facts(table: str, *fields: str) -> DataFrame:
        env = parse_envelopes(decoded_messages(changes, distinct=False).where(may_name(table)), keep=())
        wanted = (F.col("database") == database) & (F.col("table_name") == table) & (F.col("type") == "insert") & F.col("data_ok")
        # This filter comes after the removal of copies: placed before it, it would parse the message again.
        return env.select("seq", wanted.alias("wanted"), *[F.try_element_at("data", F.lit(name)).alias(name) for name in fields]
                          ).dropDuplicates(["seq"]).where("wanted")

    payments = facts("payment_info", "order_id", "user_id").select(F.col("seq").alias("payment_seq"), "order_id", "user_id")
    lines = facts("order_detail", "order_id", "sku_id", "split_total_amount").select(
        F.col("seq").alias("line_seq"), "order_id", "sku_id",
        strict_decimal(F.col("split_total_amount"), 38, 2).alias("line_amount"))
    return payments.join(lines, "order_id").select(
        "payment_seq", "line_seq", "order_id", "user_id", "sku_id", "line_amount")


def paid_order_lines_query(changes: DataFrame, table_path: str, checkpoint: str, database: str = "shop",
                           name: str = "paid_order_lines", available_now: bool = False,
                           interval: str | None = None) -> StreamingQuery:
    writer = (paid_order_lines(changes, database).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, available_now, interval).start()


def unpaid_orders(changes: DataFrame, wait: str = "30 minutes", database: str = "shop", lateness: str = "0 seconds") -> DataFrame:
    """Orders for which no payment arrived within ``wait``, each reported once its wait is over.

    An order leaves the state then. Payments stay in it, since one may arrive at any time before its order.
    ``lateness`` is how far topic partitions may lag behind each other.
    """
    # Every message moves the watermark on. Spark would drop the others before it takes the time, unless what it tests needs the time.
    timed = changes.withWatermark("arrived_at", lateness).withColumn("value", F.when(F.col("arrived_at").isNotNull(), F.col("value")))

    def facts(table: str, *fields: str) -> DataFrame:
        env = parse_envelopes(decoded_messages(timed, distinct=False).where(may_name(table)), keep=("arrived_at",))
        wanted = admission(database) & (F.col("table_name") == table) & (F.col("type") == "insert")
        # This filter comes after the removal of copies: placed before it, it would parse the message again.
        return env.select("seq", "arrived_at", wanted.alias("wanted"), *[F.try_element_at("data", F.lit(name)).alias(name) for name in fields]
                          ).dropDuplicatesWithinWatermark(["seq"]).where("wanted")

    orders = facts("order_info", "id", "user_id", "total_amount").select(
        "seq", F.col("id").alias("order_id"), "user_id", "total_amount", F.col("arrived_at").alias("ordered_at"))
    payments = facts("payment_info", "order_id").select(
        F.col("order_id").alias("paid_order"), F.col("arrived_at").alias("paid_at"))
    in_time = (F.col("order_id") == F.col("paid_order")) & (F.col("paid_at") <= F.col("ordered_at") + F.expr(f"INTERVAL {wait}"))
    return orders.join(payments, in_time, "left").where("paid_at is null").select(
        "seq", "order_id", "user_id", strict_decimal(F.col("total_amount"), 38, 2).alias("amount"),
        (F.col("ordered_at") + F.expr(f"INTERVAL {wait}")).alias("due_at"))


def unpaid_orders_query(changes: DataFrame, table_path: str, checkpoint: str, database: str = "shop", lateness: str = "0 seconds",
                        name: str = "unpaid_orders", available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    writer = (unpaid_orders(changes, database=database, lateness=lateness).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, available_now, interval).start()


def in_read_order(batch: DataFrame, batch_id: int) -> DataFrame:
    """Number the rows of a micro-batch after those of all earlier ones: rules first, then data by partition and
    offset. A repeated batch holds the same offsets and gets the same numbers. Room is left for 2^36 rows a batch."""
    numbered = with_position(batch, ["is_data", "topic_partition", "topic_offset", "seq"])
    return numbered.withColumn("seq", F.lit(batch_id * 2 ** 36) + F.col("position")).drop("position")


def dim_sync_query(changes: DataFrame, rule_changes: DataFrame, store: DimensionStore, checkpoint: str,
                   preload_reader, base_cells_reader=None, name: str = "dim_sync", available_now: bool = False,
                   interval: str | None = None, after_cells_written=None, as_read: bool = False) -> StreamingQuery:
    """The dimension load as a restartable stream over both inputs.

    Both streams are unioned under a ``kind`` column into one query, so one
    checkpoint covers both offsets.  Each micro-batch is applied by
    :meth:`DimensionStore.run_batch` under the micro-batch id: the store reads
    only batches committed before it, so a micro-batch replayed after a
    failure writes the same tables again.  ``preload_reader`` and
    ``base_cells_reader`` are called only when the store holds no committed
    batch, so a restart keeps the saved rules instead of preloading again.

    Files carry one common order of both inputs in ``seq``, and a rule change
    that arrives late is still applied in its place. Topics have no common
    order: with ``as_read`` each batch applies its rule changes first, then its
    data changes by partition and offset, after everything read before.
    """
    data = changes.select(F.lit(True).alias("is_data"), "seq", "topic_partition", "topic_offset", "arrived_at",
                          "value", F.lit(None).cast("string").alias("rule_value"))
    rules = rule_changes.select(F.lit(False).alias("is_data"), "seq", F.lit(None).cast("int").alias("topic_partition"),
                                F.lit(None).cast("bigint").alias("topic_offset"),
                                F.lit(None).cast("timestamp").alias("arrived_at"),
                                F.lit(None).cast("binary").alias("value"), F.col("value").alias("rule_value"))
    both = data.unionByName(rules)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Numbered rows lie evenly already; others are as uneven as the files they came in.
        batch = (in_read_order(batch, batch_id) if as_read else spread(batch, part=True)).persist()
        first = store.last_committed(before=batch_id) is None
        store.run_batch(
            batch_id,
            batch.where("is_data").select("seq", "topic_partition", "topic_offset", "arrived_at", "value"),
            batch.where("NOT is_data").select("seq", F.col("rule_value").alias("value")),
            preload=preload_reader() if first else None,
            base_cells=base_cells_reader() if (first and base_cells_reader is not None) else None,
            after_cells_written=after_cells_written,
        )
        batch.unpersist()

    writer = both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(writer, available_now, interval).start()
