"""Structured Streaming jobs over the raw topic: routing, bounded replay, running counts
and per-batch upserts into bronze, all restartable from their checkpoints."""

from curata.streaming.ingest import (
    stream_bounded_replay,
    stream_bronze_upsert,
    stream_route_counts,
    stream_validate_route,
)

__all__ = ["stream_validate_route", "stream_bounded_replay", "stream_route_counts", "stream_bronze_upsert"]
