"""Generic operators: each takes DataFrames and column names, so it works on
any table.  The recruiting model in ``staffmart.plans`` is one configuration
of them."""

from staffmart.operators import calendar, conform, periods, quality, ranking

__all__ = ["calendar", "conform", "periods", "quality", "ranking"]
