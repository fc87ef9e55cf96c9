"""Monthly calendars and interval arithmetic without range joins.

Joining rows to months with ``date BETWEEN month_start AND month_end`` or
``start <= month_end AND (end IS NULL OR end > month_end)`` plans as a nested
loop join costing rows x months.  These operators reduce rows to month keys
first and only then meet the (small) calendar:

* a point in time belongs to ``trunc(d, 'month')`` - a plain group key;
* an interval ``[start, end)`` is open at the end of month ``m`` exactly when
  ``month(start) <= m < month(end)`` (``end`` NULL meaning still open), so it
  contributes +1 at ``month(start)`` and -1 at ``month(end)``; summing these
  deltas per month and taking a running total over the calendar gives the
  month-end count for every month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffmart.functions import month_start
from staffmart.operators.quality import union_all


def date_bounds(sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """One row: smallest and largest non-NULL calendar date over the columns."""
    parts = [
        df.agg(F.min(F.col(c).cast("date")).alias("min_date"),
               F.max(F.col(c).cast("date")).alias("max_date"))
        for df, c in sources
    ]
    return union_all(parts).agg(F.min("min_date").alias("min_date"),
                                F.max("max_date").alias("max_date"))


def month_spine(bounds: DataFrame) -> DataFrame:
    """Every month from the month of ``min_date`` to that of ``max_date``, inclusive.

    No rows when the bounds are NULL, and no cap on the number of months.
    """
    months = F.sequence(month_start("min_date"), month_start("max_date"),
                        F.expr("INTERVAL 1 MONTH"))
    return (bounds.where(F.col("min_date").isNotNull())
            .select(F.explode(months).alias("month_start_date"))
            .select("month_start_date", F.last_day("month_start_date").alias("month_end_date")))


def open_interval_deltas(df: DataFrame, start: str, end: str, by: Sequence[str] = (),
                         weight: str | None = None) -> DataFrame:
    """``(by..., month_start_date, delta)`` summed per key: +1 where an interval
    opens, -1 where it closes (``weight`` instead of 1 for pre-counted rows).

    Rows with a NULL start, or whose end falls in or before the start month,
    are never open at a month end and emit nothing.  Deltas are aggregated
    map-side, so a hot key costs one row per task before the shuffle.
    """
    s, e = month_start(start), month_start(end)
    w = F.col(weight) if weight else F.lit(1)
    valid = df.where(F.col(start).isNotNull() & (F.col(end).isNull() | (e > s)))
    opens = valid.select(*by, s.alias("month_start_date"), w.alias("delta"))
    closes = valid.where(F.col(end).isNotNull()).select(
        *by, e.alias("month_start_date"), (-w).alias("delta"))
    return (opens.unionByName(closes)
            .groupBy(*by, "month_start_date").agg(F.sum("delta").cast("bigint").alias("delta")))


def open_at_month_end(df: DataFrame, start: str, end: str, spine: DataFrame,
                      name: str = "open_reqs_month_end") -> DataFrame:
    """Rows open at each month end of ``spine``, dense (0 where none).

    The running total runs over the calendar only (one row per month, plus at
    most one delta row per month), never over the input rows.
    """
    deltas = open_interval_deltas(df, start, end)
    rows = spine.select("month_start_date", F.lit(0).cast("bigint").alias("delta"),
                        F.lit(True).alias("_on_spine")) \
        .unionByName(deltas.withColumn("_on_spine", F.lit(False)))
    w = Window.orderBy("month_start_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn(name, F.sum("delta").over(w).cast("bigint"))
            .where("_on_spine").select("month_start_date", name))


def open_at_month_end_by(df: DataFrame, start: str, end: str, grid: DataFrame, by: str,
                         name: str = "open_reqs_month_end", weight: str | None = None) -> DataFrame:
    """Like ``open_at_month_end`` for every ``(by, month_start_date)`` row of ``grid``.

    The running total is partitioned by ``by``, so each window partition holds
    at most two rows per month of one key, however skewed the input is: the
    deltas were already collapsed per (key, month) before this shuffle.
    """
    deltas = open_interval_deltas(df, start, end, by=[by], weight=weight)
    rows = grid.select(by, "month_start_date", F.lit(0).cast("bigint").alias("delta"),
                       F.lit(True).alias("_on_grid")) \
        .unionByName(deltas.withColumn("_on_grid", F.lit(False)))
    w = Window.partitionBy(by).orderBy("month_start_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn(name, F.sum("delta").over(w).cast("bigint"))
            .where("_on_grid").select(by, "month_start_date", name))


def months_between_bounds(bounds: DataFrame) -> tuple[Column, Column]:
    """First and last month of the calendar as columns of one scalar subquery.

    Both come from the same subquery expression, which Spark evaluates once
    per query (subquery reuse), so the bounds cost a single pass over the
    activity columns however often they are referenced.
    """
    months = bounds.select(F.struct(month_start("min_date").alias("lo"),
                                    month_start("max_date").alias("hi")).alias("m")).scalar()
    return months.getField("lo"), months.getField("hi")


def dense_grid(members: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every member row once per calendar month (members x months, no join).

    Each member row expands the month sequence between the bounds, which are
    read as scalar subqueries; no months when the bounds are NULL.
    """
    lo, hi = months_between_bounds(bounds)
    months = F.when(lo.isNotNull(), F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return members.select("*", F.explode(months).alias("month_start_date"))


def open_months(df: DataFrame, start: str, end: str, last_month: Column) -> DataFrame:
    """One row per input row and month end at which it is open, up to ``last_month``.

    Used where a per-row value (such as age) must be measured at each month
    end.  Rows never open at a month end expand to nothing; ``sequence`` is
    only called with start <= stop.
    """
    s, e = month_start(start), month_start(end)
    stop = F.when(F.col(end).isNull(), last_month).otherwise(
        F.least(F.add_months(e, -1), last_month))
    valid = df.where(F.col(start).isNotNull() & (F.col(end).isNull() | (e > s)) & (s <= stop))
    return valid.select("*", F.explode(F.sequence(s, stop, F.expr("INTERVAL 1 MONTH")))
                        .alias("month_start_date"))


def open_in(df: DataFrame, start: str, end: str, months: Sequence[Column]) -> DataFrame:
    """One row per input row and month of ``months`` (first days) at whose end it is open.

    For a report on a few months: no calendar is built, and rows that are open
    at none of these month ends go no further than the scan.
    """
    def if_open(month: Column) -> Column:
        last = F.last_day(month)
        return F.when((F.col(start) <= last) & (F.col(end).isNull() | (F.col(end) > last)), month)

    return (df.where(F.col(start) <= F.last_day(F.greatest(*months) if len(months) > 1 else months[0]))
            .select("*", F.explode(F.array_compact(F.array(*map(if_open, months)))).alias("month_start_date")))


def duration_by_month(df: DataFrame, start: str, end: str) -> DataFrame:
    """Per month of ``end``: rows with both dates, and the sum of ``end - start`` days."""
    both = df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    return both.groupBy(month_start(end).alias("month_start_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("closed"),
        F.sum(F.datediff(F.col(end), F.col(start))).cast("bigint").alias("total_days"))
