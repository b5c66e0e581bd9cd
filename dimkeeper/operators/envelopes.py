"""Change envelopes: parse decoded messages, admit data changes.

A change record is a JSON object ``{database, table, type, ts, data, old, ...}``.
``data`` is the row image (before the change for a delete), ``old`` the prior
values of changed columns.  Parsing is one JSON pass over the message (with
non-integer numbers quoted so that they keep their written text) plus one pass
over the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkeeper.functions.json import parse_object, parse_text_map, quote_numbers, text_map_values, unmark

# The change types the loader applies, compared case-sensitively.
ADMITTED_TYPES = ["insert", "update", "delete", "bootstrap-insert"]

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())

# The envelope as parsed in one pass: an object payload lands straight in a
# map; any other payload (a string holding an object, or a bad one) leaves the
# map null and is read again as text, which is rare.
ENVELOPE_MAP_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("data", _TEXT_MAP),
    T.StructField("old", _TEXT_MAP),
])
_DATA_AS_TEXT = T.StructType([T.StructField("data", T.StringType())])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("old", T.StringType()),
])


def parse_envelopes(decoded: DataFrame, keep: tuple[str, ...] = ("arrived_at",)) -> DataFrame:
    """Parse decoded messages (``seq, text, ...``) into envelope columns.

    Adds ``is_object`` (the text is exactly one JSON object), ``database``,
    ``table_name``, ``type``, ``commit_ts``, ``data`` (payload map, or null),
    ``data_ok`` (false when a payload is present but is not an object or a
    string holding one) and ``old`` (map of prior values).  Rows that are not
    objects are kept with ``is_object`` false so that callers can reject them.
    """
    quoted = quote_numbers(F.col("text"))
    parsed = decoded.select(
        "seq", "text", *keep, parse_object(quoted, ENVELOPE_MAP_SCHEMA).alias("env"),
        F.col("text").alias("_text"),
    )
    data_text = parse_object(quote_numbers(F.col("_text")), _DATA_AS_TEXT).getField("data")
    fallback = F.when(F.col("env").isNotNull() & F.col("env.data").isNull(), data_text)
    with_maps = parsed.select(
        "seq", "text", *keep,
        F.col("env").isNotNull().alias("is_object"),
        F.col("env.database").alias("database"),
        F.col("env.table").alias("table_name"),
        F.col("env.type").alias("type"),
        F.timestamp_seconds(unmark(F.col("env.ts")).try_cast("decimal(20,6)")).alias("commit_ts"),
        text_map_values(F.col("env.data")).alias("_obj"),
        fallback.alias("_data_text"),
        text_map_values(F.col("env.old")).alias("old"),
    )
    data = F.coalesce(F.col("_obj"), parse_text_map(F.col("_data_text")))
    return with_maps.select(
        "seq", "text", *keep, "is_object", "database", "table_name", "type", "commit_ts",
        data.alias("data"),
        (F.col("_obj").isNotNull() | F.col("_data_text").isNull() | data.isNotNull()).alias("data_ok"),
        "old",
    )


def admission(database: str) -> Column:
    """Condition of a data change the loader accepts."""
    return (
        F.col("is_object")
        & (F.col("database") == F.lit(database))
        & F.col("type").isin(ADMITTED_TYPES)
        & F.col("data_ok")
        & F.coalesce(F.exists(F.map_values(F.col("data")), lambda v: v.isNotNull()), F.lit(False))
    )


def admitted_changes(envelopes: DataFrame, database: str) -> DataFrame:
    return envelopes.where(admission(database))
