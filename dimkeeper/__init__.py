"""dimkeeper: keep warehouse dimension tables current from a database change log.

The library reads raw change-log messages (JSON change records of an online
shop's database) and a routing-rule table that itself changes while the log
runs.  It decodes and parses the messages, admits data changes, routes each one
by the rule in force when it arrived, keeps the columns that rule lists, and
folds the result into one dimension table per rule: column-level upserts where
a null never clears a stored value, whole-row deletes, and table creates, drops
and empties driven by the rule changes.

Everything is a Spark DataFrame job.  The same operators serve batch backfills
(`dimkeeper.plans`) and restartable Structured Streaming loads
(`dimkeeper.streaming`).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
