"""The routing-rule table: its start-up preload and its change stream.

A rule says which source table feeds which dimension table, which payload
columns are kept, the column family and the column whose value is the row key.
The preload is the table as read when the job starts (a Parquet copy or a JDBC
query); the change stream holds Debezium-style records ``{op, before, after}``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkeeper.sources.changelog import read_topic, topic_message_id
from dimkeeper.sources.tables import read_table

# The five rule fields, in their canonical order.
RULE_FIELDS = ["source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key"]

RULE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RULE_FIELDS])

RULE_CHANGES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])


def _camel_to_snake(name: str) -> str:
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


def bind_rule_columns(df: DataFrame) -> DataFrame:
    """Bind result columns to the rule record by name.

    Names are matched after mapping camelCase to snake_case and lower case, so
    ``sinkTable``, ``SINK_TABLE`` and ``sink_table`` all bind.  Missing fields
    become null, extra columns are ignored and values are cast to text.
    """
    by_name = {}
    for column in df.columns:
        by_name.setdefault(_camel_to_snake(column), column)
        by_name.setdefault(column.lower(), column)
    return df.select(*[
        (F.col(f"`{by_name[name]}`").cast("string") if name in by_name else F.lit(None).cast("string")).alias(name)
        for name in RULE_FIELDS
    ])


def read_rule_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The preload from a Parquet copy of the rule table, tagged ``op = 'r'``."""
    return bind_rule_columns(read_table(spark, folder, "rule_snapshot")).withColumn("op", F.lit("r"))


def jdbc_options(url: str, query: str, properties: dict | None = None) -> dict:
    """Reader options for a SELECT. Spark only partitions a read of a table, so a partitioned one names the
    query as a derived table."""
    properties = dict(properties or {})
    source = {"dbtable": f"({query}) rules"} if "partitionColumn" in properties else {"query": query}
    return {"url": url, **source, **properties}


def read_rule_snapshot_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The preload straight from the configuration database with any SELECT.

    The rule table is small, so one JDBC partition suffices; for a large query
    pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``properties``.
    """
    reader = spark.read.format("jdbc").options(**jdbc_options(url, query, properties))
    return bind_rule_columns(reader.load()).withColumn("op", F.lit("r"))


def read_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rule_changes")


def read_rule_changes_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RULE_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def rule_change_columns(records: DataFrame) -> DataFrame:
    """Kafka records with the columns of the rule change table."""
    return records.select(topic_message_id(F.col("partition"), F.col("offset")).alias("seq"),
                          F.col("value").cast("string").alias("value"))


def read_kafka_rule_changes(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                            **options: str) -> DataFrame:
    """The topic of rule changes as a stream, from its start by default."""
    return rule_change_columns(read_topic(spark, servers, topic, starting_offsets, **options))
