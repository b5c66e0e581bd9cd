"""DuckDB statements of what some queries return, over the same tables
(registered as views under their table names).  Tests compare the Spark
queries with them."""

REDELIVERED_MESSAGES = """
SELECT seq, min(topic_partition) AS topic_partition, min(topic_offset) AS topic_offset, count(*) AS copies
FROM db_changes GROUP BY seq HAVING count(*) > 1
"""

PARTITION_OFFSET_AUDIT = """
WITH offs AS (
  SELECT topic_partition, topic_offset, min(seq) AS seq FROM db_changes GROUP BY 1, 2
), nx AS (
  SELECT *, lead(seq) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS next_seq FROM offs
), per_rows AS (
  SELECT topic_partition, count(*) AS n_rows FROM db_changes GROUP BY 1
)
SELECT n.topic_partition, min(topic_offset) AS min_offset, max(topic_offset) AS max_offset,
       count(*) AS n_messages, r.n_rows,
       max(topic_offset) - min(topic_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE next_seq < seq) AS order_breaks
FROM nx n JOIN per_rows r USING (topic_partition)
GROUP BY n.topic_partition, r.n_rows
"""

RULE_PRELOAD = """
SELECT source_table, sink_table, sink_columns, sink_family, sink_row_key, 'r' AS op FROM rule_snapshot
"""

QUERIES: dict[str, str] = {
    "rule_preload": RULE_PRELOAD,
}
