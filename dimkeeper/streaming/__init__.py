"""Structured Streaming jobs: raw landing, live throughput, the dimension load."""

from dimkeeper.streaming.jobs import (
    change_rate_windows_query,
    changelog_ingest_query,
    dim_sync_query,
    paid_order_lines_query,
    unpaid_orders_query,
)

__all__ = ["changelog_ingest_query", "change_rate_windows_query", "dim_sync_query",
           "paid_order_lines_query", "unpaid_orders_query"]
