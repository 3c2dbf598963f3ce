"""Schema-independent DataFrame transforms used by the reports."""

from tillroll.operators.ranking import dense_rank_desc, top_k_with_ties
from tillroll.operators.rollup import null_profile, period_rollup
from tillroll.operators.series import (
    first_in_series,
    last_in_series,
    moving_mean,
    running_total,
    series_total,
    window_sum,
    with_next_trend,
    with_previous,
)
from tillroll.operators.stats import exact_median

__all__ = [
    "dense_rank_desc",
    "exact_median",
    "first_in_series",
    "last_in_series",
    "moving_mean",
    "null_profile",
    "period_rollup",
    "running_total",
    "series_total",
    "top_k_with_ties",
    "window_sum",
    "with_next_trend",
    "with_previous",
]
