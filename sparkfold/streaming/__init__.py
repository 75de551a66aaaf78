"""Structured Streaming jobs (see :mod:`sparkfold.streaming.jobs`)."""

from sparkfold.streaming.jobs import (account_payment_sessions, clicks_to_purchases,
                                      event_type_sliding, event_type_tumbling,
                                      events_dedup_stream, payment_lifecycle_state,
                                      stream_capture_join, stream_late_counts,
                                      stream_merchant_hourly, stream_payment_dedup,
                                      user_funnel_stream, user_sessions_stream)

__all__ = [
    "account_payment_sessions", "clicks_to_purchases", "event_type_sliding",
    "event_type_tumbling", "events_dedup_stream", "payment_lifecycle_state",
    "stream_capture_join", "stream_late_counts", "stream_merchant_hourly",
    "stream_payment_dedup", "user_funnel_stream", "user_sessions_stream",
]
