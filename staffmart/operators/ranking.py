"""Order-dependent numbering without funnelling rows through one task.

A ``Window`` with an ``orderBy`` but no ``partitionBy`` moves every row into a
single partition.  These helpers sort with Spark's range-partitioned global
sort instead, materialise the sorted partitions with a reliable
``checkpoint()`` (so a retried task sees exactly the same rows in the same
order), and turn the per-partition positions into global ones with offsets
computed from one row per partition.

* ``number_rows``      - consecutive numbers 1..N in a total order
                         (surrogate keys, load ranks);
* ``running_total``    - the same, plus a cumulative sum in that order;
* ``competition_rank`` - ``1 + number of rows with a strictly larger value``,
                         computed over distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ensure_checkpoint_dir(spark) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names in ``spark.checkpoint.dir``; when the
    session has none, falls back to ``_checkpoints`` under the table store
    root, which is itself a shared location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        from staffmart.sources.store import store_root
        folder = spark.conf.get("spark.checkpoint.dir", None) or f"{store_root(spark)}/_checkpoints"
        sc.setCheckpointDir(folder)
        current = sc.getCheckpointDir()
    return current


def _sorted_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Globally sorted rows with ``_part`` (sorted partition) and ``_pos`` (index in it)."""
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    return (sorted_df
            .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
            .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
            .drop("_mid"))


def _partition_offsets(pos: DataFrame, value: Column | None) -> DataFrame:
    """Rows (and value totals) of all earlier partitions, one row per partition.

    The window runs over one row per sorted partition - bounded by the
    partition count, not by the data.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if value is not None:
        aggs.append(F.coalesce(F.sum(value), F.lit(0)).alias("_total"))
    per_part = pos.groupBy("_part").agg(*aggs)
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    out = per_part.withColumn("_row_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    if value is not None:
        out = (out.withColumn("_value_offset", F.coalesce(F.sum("_total").over(w), F.lit(0)))
               .withColumn("_grand_total", F.sum("_total").over(everything)))
    return F.broadcast(out.drop("_rows", *(["_total"] if value is not None else [])))


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (ties: arbitrary but stable)."""
    pos = _sorted_positions(df, order)
    offsets = _partition_offsets(pos, None)
    return (pos.join(offsets, "_part")
            .withColumn(name, (F.col("_row_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_part", "_pos", "_row_offset"))


def running_total(df: DataFrame, order: Sequence[Column], value: str, rank_name: str,
                  total_name: str, grand_total_name: str | None = None) -> DataFrame:
    """Add a 1..N position and the cumulative sum of ``value`` up to each row
    (and, with ``grand_total_name``, the sum over all rows, taken from the
    per-partition totals rather than another pass over the data)."""
    pos = _sorted_positions(df, order)
    offsets = _partition_offsets(pos, F.col(value))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (pos.join(offsets, "_part")
           .withColumn(rank_name, (F.col("_row_offset") + F.col("_pos") + 1).cast("int"))
           .withColumn(total_name, (F.col("_value_offset")
                                    + F.coalesce(F.sum(value).over(within), F.lit(0))).cast("bigint")))
    if grand_total_name:
        out = out.withColumn(grand_total_name, F.col("_grand_total").cast("bigint"))
    return out.drop("_part", "_pos", "_row_offset", "_value_offset", "_grand_total")


def competition_rank(df: DataFrame, value: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``1 + number of rows (in the same partition) with a strictly larger value``.

    Ties share a rank and the next rank is skipped.  Only the distinct values
    and their multiplicities are ranked, so the window's input is bounded by
    the number of distinct values rather than the number of rows.
    """
    keys = list(partition_by)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(F.col(value).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")) \
        .drop("_n")
    return df.join(ranks, on=[*keys, value], how="left")
