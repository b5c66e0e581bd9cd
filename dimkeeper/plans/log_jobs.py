"""Jobs that write the landed change log anew: without personal data of deleted users, or without what no table needs.

Each job writes ``db_changes`` below a fresh folder of the session's shared work root, unless a folder
is given, and returns what it changed or kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.functions.members import erase_fields
from dimkeeper.operators.common import broadcast_if_small
from dimkeeper.plans.replay import DEFAULT_DATABASE, Replay
from dimkeeper.session import new_work_dir
from dimkeeper.sources.tables import table_path

#: Fields of users and of their orders that tell who somebody is.
PERSONAL_FIELDS = ("login_name", "nick_name", "passwd", "name", "phone_num", "email", "head_img", "birthday", "gender",
                   "consignee", "consignee_tel", "delivery_address")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def erase_deleted_users(spark: SparkSession, folder: str, log_folder: str | None = None,
                        database: str = DEFAULT_DATABASE) -> DataFrame:
    """Set the personal fields of users whose account was deleted to null, in every message about them.

    Returns these messages with their new payload. In the log only those fields change; all other
    bytes and messages stay as they are, copies included.
    """
    replay = Replay(spark, folder, database=database)
    log_folder = log_folder or new_work_dir(spark, "erased-log")
    own_id = F.try_element_at("data", F.when(F.col("table_name") == "user_info", F.lit("id")).otherwise(F.lit("user_id")))
    users = replay.admitted.where(F.col("table_name") == "user_info").select(own_id.alias("user_id"), "seq", "type")
    gone = (users.where("user_id is not null").groupBy("user_id").agg(F.max_by("type", "seq").alias("last"))
            .where(F.col("last") == "delete").select("user_id"))

    def known(fields: str) -> Column:
        return F.coalesce(F.exists(F.map_entries(fields), lambda e: e["key"].isin(*PERSONAL_FIELDS) & e["value"].isNotNull()), F.lit(False))

    about = (replay.envelopes.where(F.col("is_object") & (F.col("database") == database) & (known("data") | known("old")))
             .select("seq", "table_name", own_id.alias("user_id"), "data").join(broadcast_if_small(gone), "user_id", "left_semi"))
    data = F.transform_values("data", lambda name, value: F.when(~name.isin(*PERSONAL_FIELDS), value))
    erased = _stored(about.select("seq", "table_name", "user_id", data.alias("data")), f"{log_folder}/erased")

    @F.pandas_udf("binary")
    def without_personal_fields(messages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in messages:
            yield batch.map(lambda message: erase_fields(bytes(message), PERSONAL_FIELDS), na_action="ignore")

    touched = broadcast_if_small(erased.select("seq"))
    log = replay.raw_changes
    changed = log.join(touched, "seq", "left_semi").withColumn("value", without_personal_fields("value"))
    log.join(touched, "seq", "left_anti").unionByName(changed).write.parquet(table_path(log_folder, "db_changes"))
    return erased


def changelog_compact(spark: SparkSession, folder: str, log_folder: str | None = None,
                      database: str = DEFAULT_DATABASE) -> DataFrame:
    """Keep only the messages that the final dimension tables still need, once each and unchanged.

    ``write`` messages set a cell that exists at the end. ``delete`` messages are the last delete of a row that
    was stored before the log, in a table that no rule drops or empties. Replaying the compacted log
    from the same stored cells ends in the same tables.
    """
    replay = Replay(spark, folder, database=database)
    log_folder = log_folder or new_work_dir(spark, "compact-log")
    writes = replay.final_cells.where("seq is not null").select("seq", F.lit("write").alias("reason"), "sink_table", "row_key").distinct()
    deletes = (replay.applied.where(F.col("op_type") == "delete").groupBy("sink_table", "row_key").agg(F.max("seq").alias("seq"))
               .join(F.broadcast(replay.cuts), "sink_table", "left_anti")
               .join(replay.dim_cells.select("sink_table", "row_key"), ["sink_table", "row_key"], "left_semi"))
    needed = writes.unionByName(deletes.select("seq", F.lit("delete").alias("reason"), "sink_table", "row_key"))
    places = replay.envelopes.select("seq", "topic_partition", "topic_offset")
    kept = _stored(places.join(needed, "seq").select("seq", "topic_partition", "topic_offset", "reason", "sink_table", "row_key"),
                   f"{log_folder}/kept")
    log = replay.raw_changes.where("value is not null").join(kept.select("seq"), "seq", "left_semi")
    log.dropDuplicates(["seq"]).write.parquet(table_path(log_folder, "db_changes"))
    return kept
