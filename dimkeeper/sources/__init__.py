"""Readers of the loader's inputs: change log, rule table, stored dimensions."""

from dimkeeper.sources.tables import read_table
from dimkeeper.sources.changelog import (
    CHANGELOG_SCHEMA,
    read_changelog,
    read_changelog_stream,
    read_kafka_changelog,
    decoded_messages,
)
from dimkeeper.sources.rules import (
    RULE_FIELDS,
    RULE_CHANGES_SCHEMA,
    read_rule_snapshot,
    read_rule_snapshot_jdbc,
    read_rule_changes,
    read_rule_changes_stream,
    read_kafka_rule_changes,
    bind_rule_columns,
)
from dimkeeper.sources.store import read_dim_cells

__all__ = [
    "read_table",
    "CHANGELOG_SCHEMA",
    "read_changelog",
    "read_changelog_stream",
    "read_kafka_changelog",
    "decoded_messages",
    "RULE_FIELDS",
    "RULE_CHANGES_SCHEMA",
    "read_rule_snapshot",
    "read_rule_snapshot_jdbc",
    "read_rule_changes",
    "read_rule_changes_stream",
    "read_kafka_rule_changes",
    "bind_rule_columns",
    "read_dim_cells",
]
