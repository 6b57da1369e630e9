"""Structured Streaming jobs over drops that arrive as files.

Every query is checkpointed in its own folder, so a stopped query resumes where it left off:

* :func:`ingest_stream` consolidates a feed into a file sink (exactly once through the
  sink's commit log);
* :func:`fan_out_stream` writes each micro-batch to a document collection and to a CSV
  folder per batch id (a replayed batch overwrites its own folder);
* :func:`spend_stream` and :func:`daily_topup_stream` keep running aggregates in the state
  store and publish each batch's changed rows to a changelog folder per batch id;
  :func:`latest` reads the current value of every key back;
* :func:`dedup_stream` writes each distinct record once, remembering seen records in state.
"""

from mobilytics.streaming.jobs import (
    daily_topup_totals,
    daily_topup_stream,
    dedup_stream,
    fan_out_batch,
    fan_out_stream,
    file_stream,
    ingest_stream,
    latest,
    spend_stream,
)

__all__ = [
    "daily_topup_stream",
    "daily_topup_totals",
    "dedup_stream",
    "fan_out_batch",
    "fan_out_stream",
    "file_stream",
    "ingest_stream",
    "latest",
    "spend_stream",
]
