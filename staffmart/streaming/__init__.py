"""Structured Streaming versions of the monthly roll-ups."""

from staffmart.streaming.monthly import (
    StreamPaths,
    compact,
    current_state,
    duplicate_events_stream,
    read_stream,
    sla_compliance_stream,
    spend_monthly_stream,
)

__all__ = [
    "StreamPaths",
    "compact",
    "current_state",
    "duplicate_events_stream",
    "read_stream",
    "sla_compliance_stream",
    "spend_monthly_stream",
]
