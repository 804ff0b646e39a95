"""Structured Streaming jobs that process a feed incrementally.

Each job processes the available data in micro-batches and then stops. Rerunning with the same
``output`` resumes from the checkpoint. Writes are idempotent by batch ID, so retrying a batch after
a failure creates no duplicates. No job uses a watermark: sales can arrive over a year late, and
none may be dropped.
"""

from tillroll.streaming.aggregates import (
    stream_customer_totals,
    stream_load_monitor,
    stream_monthly_trends,
    stream_top_products,
)
from tillroll.streaming.records import (
    stream_csv_ingest,
    stream_drop_resent_sales,
    stream_fact_lookup,
)

__all__ = [
    "stream_csv_ingest",
    "stream_customer_totals",
    "stream_drop_resent_sales",
    "stream_fact_lookup",
    "stream_load_monitor",
    "stream_monthly_trends",
    "stream_top_products",
]
