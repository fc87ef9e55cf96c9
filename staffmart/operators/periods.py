"""Comparisons across calendar months on sparse monthly tables.

Monthly marts only hold months that had activity, so "the previous row" is
not "the previous month".  Period changes therefore look up the exact earlier
calendar month with an equi-join on ``add_months``, and rolling averages use a
range frame over a month index rather than a row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmart.functions import exact_ratio


def period_change(df: DataFrame, measure: str, by: Sequence[str] = (),
                  periods: Sequence[tuple[int, str, str]] = ((1, "prior_month", "mom_change"),
                                                             (12, "prior_year", "yoy_change")),
                  month: str = "month_start_date") -> DataFrame:
    """For each row, the measure ``n`` calendar months earlier and the change.

    ``periods`` holds ``(months_back, prior_prefix, change_name)``; the prior
    value column is ``<prior_prefix>_<measure suffix>``-style naming chosen by
    the caller through ``prior_prefix``.  Missing earlier months give NULL,
    never zero.  Keys in ``by`` compare with NULL-safe equality.
    """
    out = df
    for months_back, prior_name, change_name in periods:
        prior = df.select(*[F.col(k).alias(f"_p_{k}") for k in by],
                          F.add_months(F.col(month), months_back).alias("_p_month"),
                          F.col(measure).alias(prior_name))
        cond = [F.col(month) == F.col("_p_month")] + [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in by]
        out = (out.join(prior, on=cond, how="left")
               .drop("_p_month", *[f"_p_{k}" for k in by])
               .withColumn(change_name, F.col(measure) - F.col(prior_name)))
    return out


def month_index(month: str = "month_start_date"):
    """Months since year 0, so calendar months are consecutive integers."""
    return F.year(month) * 12 + F.month(month)


def rolling_mean(df: DataFrame, measure: str, months: int, by: Sequence[str], scale: int,
                 count_name: str, mean_name: str, month: str = "month_start_date",
                 measure_scale: int = 0, precision: int = 18) -> DataFrame:
    """Trailing mean of ``measure`` over ``months`` calendar months per key.

    Missing months and NULL values are left out of the mean, not counted as
    zero.  A row without a month has an empty window.  The window is
    partitioned by the keys, each partition holding one row per month of one
    key.
    """
    w = (Window.partitionBy(*by).orderBy(month_index(month))
         .rangeBetween(-(months - 1), Window.currentRow))
    dated = F.col(month).isNotNull()
    return (df.withColumn(count_name, F.when(dated, F.count(measure).over(w)).otherwise(0)
                          .cast("int"))
            .withColumn("_sum", F.when(dated, F.sum(measure).over(w)))
            .withColumn(mean_name, exact_ratio("_sum", count_name, scale,
                                               numerator_scale=measure_scale, precision=precision))
            .drop("_sum"))
