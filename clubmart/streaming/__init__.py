"""Structured Streaming jobs that keep tables current between monthly loads."""

from clubmart.streaming.activities import stream_activity_landing
from clubmart.streaming.consultations import (
    stream_same_day_conversions,
    stream_scheduled_showed,
)
from clubmart.streaming.month_close import stream_month_close
from clubmart.streaming.payments import stream_payment_dates
from clubmart.streaming.renewals import stream_renewed_agreements

__all__ = [
    "stream_activity_landing",
    "stream_month_close",
    "stream_payment_dates",
    "stream_renewed_agreements",
    "stream_same_day_conversions",
    "stream_scheduled_showed",
]
