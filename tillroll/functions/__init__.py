"""Column expressions shared by every report."""

from tillroll.functions.columns import (
    FEED_HEADER,
    calendar_day,
    day_start,
    down,
    elapsed_days,
    elapsed_hours,
    elapsed_seconds,
    exact_ratio,
    hour_start,
    is_cancellation,
    month_start,
    percent_label,
    percent_of,
    revenue,
    round_to,
    up,
    whole,
)

__all__ = [
    "FEED_HEADER",
    "calendar_day",
    "day_start",
    "down",
    "elapsed_days",
    "elapsed_hours",
    "elapsed_seconds",
    "exact_ratio",
    "hour_start",
    "is_cancellation",
    "month_start",
    "percent_label",
    "percent_of",
    "revenue",
    "round_to",
    "up",
    "whole",
]
