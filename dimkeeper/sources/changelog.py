"""The raw change log: one message per row, bytes plus its position.

Offline the log is a Parquet table (or a folder of Parquet files that grows,
read as a stream); online it is a Kafka topic.  Both give the same columns:
``seq`` (arrival order), ``topic_partition``, ``topic_offset``, ``arrived_at``
and ``value`` (the message bytes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkeeper.functions.text import decode_utf8
from dimkeeper.operators.common import broadcast_if_small, spread
from dimkeeper.sources.tables import read_table, table_path

CHANGELOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


#: Repeated messages up to this many are looked up without shuffling the log. Only their numbers are broadcast, 8 bytes each.
MAX_REPEATED = 2_000_000


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "db_changes")


def read_changelog_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a change-log folder as they appear."""
    reader = spark.readStream.schema(CHANGELOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_message_id(partition: Column, offset: Column) -> Column:
    """A number of its own for every message of a topic, rising with the offset within a partition.

    Messages of different partitions or topics have no common order; a load that needs one numbers them as they
    are read (see :func:`dimkeeper.streaming.dim_sync_query`).
    """
    return offset * F.lit(65536) + partition


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str, **options: str) -> DataFrame:
    """A Kafka topic as a stream. Needs the Kafka connector on the classpath."""
    return (spark.readStream.format("kafka").options(**options).option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def changelog_columns(records: DataFrame) -> DataFrame:
    """Kafka records with the columns of the change-log table."""
    return records.select(
        topic_message_id(F.col("partition"), F.col("offset")).alias("seq"), F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"), F.col("timestamp").alias("arrived_at"), "value")


def read_kafka_changelog(spark: SparkSession, servers: str, topic: str,
                         starting_offsets: str = "latest", **options: str) -> DataFrame:
    """The change-log topic as a stream, from its latest offset by default, or from ``earliest``."""
    return changelog_columns(read_topic(spark, servers, topic, starting_offsets, **options))


def decoded_messages(changes: DataFrame, distinct: bool = True, part: bool = False) -> DataFrame:
    """Drop null messages, decode the rest as UTF-8 (bad bytes become U+FFFD).

    Redelivered copies share their ``seq`` and bytes; ``distinct`` keeps one.
    Repeated seqs are looked up on that column alone, so only their messages
    are shuffled. ``part`` says that ``changes`` is a range of the log.
    """
    filled = changes.where(F.col("value").isNotNull())
    if distinct:
        repeated = broadcast_if_small(filled.groupBy("seq").count().where("count > 1").select("seq"), MAX_REPEATED)
        filled = filled.join(repeated, "seq", "left_anti").unionByName(
            filled.join(repeated, "seq", "left_semi").dropDuplicates(["seq"]))
    return spread(filled, part).select(
        "seq", "topic_partition", "topic_offset", "arrived_at",
        decode_utf8(F.col("value")).alias("text"),
        F.octet_length("value").alias("n_bytes"),
    )


__all__ = ["CHANGELOG_SCHEMA", "read_changelog", "read_changelog_stream", "read_kafka_changelog",
           "decoded_messages", "table_path"]
