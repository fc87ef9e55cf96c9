"""Column expressions shared by all jobs."""

from staffmart.functions.expressions import (
    clean,
    count_where,
    exact_ratio,
    mean_of,
    month_start,
    pct,
    quarter_start,
    trimmed,
)

__all__ = [
    "clean",
    "count_where",
    "exact_ratio",
    "mean_of",
    "month_start",
    "pct",
    "quarter_start",
    "trimmed",
]
