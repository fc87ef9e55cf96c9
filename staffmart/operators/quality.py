"""Generic data-quality operators: volumes, coverage, keys, orphans, rules,
flag consistency, completeness, grain and table comparison.

Every operator takes DataFrames and column names, so it works on any table.
Each one reads a table once: all checks on a table are folded into a single
aggregation (one scan, map-side partial aggregation, one small shuffle) and
the per-table one-row results are stacked with ``unionByName``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmart.functions import clean, count_where, pct, trimmed
from staffmart.sources.schema import Rule


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for every table, largest first."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return union_all(parts).orderBy(F.col("row_count").desc(), F.col("table_name"))


def date_coverage(tables: Mapping[str, DataFrame],
                  date_columns: Mapping[str, Sequence[str]], slots: int = 3) -> DataFrame:
    """Earliest and latest value of up to ``slots`` date columns per table.

    Slot 1 is reported as a zoneless timestamp (dates at midnight) so that date
    and timestamp columns share it; the other slots are dates.  Unused slots
    are typed NULLs.
    """
    parts = []
    for name, cols in date_columns.items():
        if len(cols) > slots:
            raise ValueError(f"{name}: more than {slots} date columns")
        df = tables[name]
        aggs = []
        for k in range(1, slots + 1):
            kind = "timestamp_ntz" if k == 1 else "date"
            if k <= len(cols):
                c = F.col(cols[k - 1]).cast(kind)
                aggs += [F.min(c).alias(f"date_{k}_min"), F.max(c).alias(f"date_{k}_max")]
            else:
                aggs += [F.lit(None).cast(kind).alias(f"date_{k}_min"),
                         F.lit(None).cast(kind).alias(f"date_{k}_max")]
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def surplus_rows(df: DataFrame, *keys: Column) -> Column:
    """Rows beyond the first of each distinct key, as a scalar subquery.

    It reads and shuffles nothing but the keys.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")).scalar()


def primary_key_quality(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """NULL, blank and duplicate counts of each table's single-column key.

    ``duplicate_pk`` is non-NULL keys minus distinct non-NULL keys, compared
    exactly; a repeated blank counts as blank and as duplicate.  The distinct
    count is exact (an approximation would invent or hide duplicates).
    """
    parts = []
    for name, key in keys.items():
        k = F.col(key)
        parts.append(
            tables[name].agg(
                F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                count_where(k.isNull()).alias("null_pk"),
                count_where(trimmed(k) == F.lit("")).alias("blank_pk"),
            ).select(F.lit(name).alias("table_name"), F.lit(key).alias("pk_column"), "*",
                     surplus_rows(tables[name].where(k.isNotNull()), k).alias("duplicate_pk")))
    return union_all(parts).orderBy(
        F.col("duplicate_pk").desc(), F.col("null_pk").desc(), F.col("blank_pk").desc(),
        F.col("total_rows").desc(), F.col("table_name"))


def composite_key_quality(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL key part, and rows minus distinct keys.

    A NULL part is treated as the empty string, so rows with NULL parts take
    part in the duplicate count.  Parts are compared as a struct, never as a
    delimited string, so a delimiter inside an id cannot fake a collision.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    key = F.struct(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in keys])
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        count_where(any_null).alias("null_in_composite_key"),
        (F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias("duplicate_composite_key"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def orphan_count(child: DataFrame, column: str, parent: DataFrame,
                 parent_column: str | None = None) -> DataFrame:
    """One-row DataFrame with the number of child rows whose key has no parent.

    The child side is first reduced to ``(key, rows)`` - a map-side partial
    aggregation, so a hot key costs one row per task before the shuffle - and
    only distinct keys meet the parent in the anti join.  NULL keys are not
    orphans; values compare exactly, so a padded or blank key is an orphan.
    """
    pcol = parent_column or column
    keys = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = keys.join(parents, on="_k", how="left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_count"))


def rule_violations(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``check_id, table_name, check_description, bad_row_count`` per rule.

    All rules of a table are evaluated in one aggregation over that table.
    Ordered by count descending, then id.
    """
    by_table: dict[str, list[Rule]] = defaultdict(list)
    for r in rules:
        by_table[r.table].append(r)
    parts = []
    for table, trs in by_table.items():
        counts = tables[table].agg(
            *[count_where(F.expr(r.predicate)).alias(f"_r{i}") for i, r in enumerate(trs)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(r.check_id).alias("check_id"), F.lit(r.table).alias("table_name"),
                     F.lit(r.description).alias("check_description"),
                     F.col(f"_r{i}").alias("bad_row_count"))
            for i, r in enumerate(trs)])).alias("r")).select("r.*")
        parts.append(stacked)
    return union_all(parts).orderBy(F.col("bad_row_count").desc(), F.col("check_id"))


def duplicate_groups(df: DataFrame, columns: Sequence[str], top: int | None = None,
                     count_name: str = "dup_count") -> DataFrame:
    """Groups of rows equal on ``columns`` (NULLs equal) with more than one row.

    With ``top``, the largest groups first, ties broken by the columns
    ascending with NULLs first, so the kept rows are fully determined.
    """
    groups = (df.groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
              .where(F.col(count_name) > 1))
    if top is None:
        return groups
    order = [F.col(count_name).desc()] + [F.col(c).asc_nulls_first() for c in columns]
    return groups.orderBy(*order).limit(top)


def _measurable(actual: str, target: str) -> Column:
    return F.col(actual).isNotNull() & F.col(target).isNotNull()


def flag_inconsistency(df: DataFrame, actual: str, target: str, flag: str,
                       name: str = "inconsistent_sla_rows") -> DataFrame:
    """Rows whose boolean flag contradicts ``actual <= target``; NULL flags never do."""
    on_time = F.col(actual) <= F.col(target)
    bad = _measurable(actual, target) & (
        (on_time & (F.col(flag) == F.lit(False))) | (~on_time & (F.col(flag) == F.lit(True))))
    return df.agg(count_where(bad).alias(name))


def flag_mismatch_breakdown(df: DataFrame, actual: str, target: str, flag: str) -> DataFrame:
    """``mismatch_type, row_count`` for the two directions of a wrong flag."""
    on_time = F.col(actual) <= F.col(target)
    kind = (F.when(on_time & (F.col(flag) == F.lit(False)), F.lit("flag_false_but_should_be_true"))
            .when(~on_time & (F.col(flag) == F.lit(True)), F.lit("flag_true_but_should_be_false")))
    return (df.where(_measurable(actual, target)).select(kind.alias("mismatch_type"))
            .where(F.col("mismatch_type").isNotNull())
            .groupBy("mismatch_type").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .orderBy("mismatch_type"))


def flag_totals(df: DataFrame, actual: str, target: str, flag: str) -> DataFrame:
    """Rows with both numbers, rows flagged true and rows actually late (NULL flags kept)."""
    base = df.where(_measurable(actual, target))
    return base.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        count_where(F.col(flag) == F.lit(True)).alias("flagged_met"),
        count_where(F.col(actual) > F.col(target)).alias("actually_late"))


def flag_percentages(df: DataFrame, actual: str, target: str, flag: str) -> DataFrame:
    """The totals of ``flag_totals`` as percentages of the measurable rows."""
    t = flag_totals(df, actual, target, flag)
    return t.select(
        pct("flagged_met", "total_rows").alias("percentage_flagged_met_sla"),
        pct("actually_late", "total_rows").alias("percentage_late_based_on_elapsed_time"))


def null_rates(df: DataFrame, table_name: str | None, measures: Sequence[tuple[str, str]],
               by: Sequence[Column] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Percentages of NULL and blank values in one aggregation.

    ``measures`` lists ``("null" | "blank", column)`` pairs in output order;
    NULL and blank (empty after trimming spaces) are counted separately.
    ``extra`` adds further aggregate columns to the same pass.
    """
    total = F.count(F.lit(1))
    cols = []
    for kind, c in measures:
        pred = F.col(c).isNull() if kind == "null" else trimmed(F.col(c)) == F.lit("")
        cols.append(pct(count_where(pred), total).alias(f"percentage_{kind}_{c}"))
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(total.cast("bigint").alias("total_rows"), *cols, *extra)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def conditional_completeness(applies: Column, required: Column) -> tuple[Column, Column]:
    """Rows where ``applies`` holds but ``required`` is NULL or blank, and their
    percentage of the rows where ``applies`` holds (as aggregate columns)."""
    missing = count_where(applies & clean(required).isNull())
    return missing, pct(missing, count_where(applies))


def grain_violations(df: DataFrame, keys: Sequence[str], not_null: Sequence[str] = ()) -> DataFrame:
    """Keys that occur more than once, or with a NULL in a required key column.

    NULL keys group together.  An empty result means the grain holds.
    """
    has_null = F.lit(False)
    for k in not_null:
        has_null = has_null | F.col(k).isNull()
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .withColumn("is_duplicate", F.col("row_count") > 1)
            .withColumn("has_null_key", has_null)
            .where(F.col("is_duplicate") | F.col("has_null_key")))


def compare_tables(left: DataFrame, right: DataFrame, left_name: str = "left",
                   right_name: str = "right") -> DataFrame:
    """Whether two tables are copies: schema equality and rows unique to each side.

    Rows are compared as multisets (``exceptAll``), so a repeated row must be
    repeated on both sides.  When the schemas differ, rows are compared on the
    columns both sides share, by name.
    """
    same_schema = [(f.name, f.dataType) for f in left.schema.fields] == \
                  [(f.name, f.dataType) for f in right.schema.fields]
    shared = [f.name for f in left.schema.fields if f.name in right.columns]
    lp, rp = left.select(*shared), right.select(*shared)
    left_only = lp.exceptAll(rp).agg(F.count(F.lit(1)).alias("n"))
    right_only = rp.exceptAll(lp).agg(F.count(F.lit(1)).alias("n"))
    lcount = left.agg(F.count(F.lit(1)).alias("n"))
    rcount = right.agg(F.count(F.lit(1)).alias("n"))
    return union_all([
        lcount.select(F.lit("left_rows").alias("k"), "n"),
        rcount.select(F.lit("right_rows").alias("k"), "n"),
        left_only.select(F.lit("left_only_rows").alias("k"), "n"),
        right_only.select(F.lit("right_only_rows").alias("k"), "n"),
    ]).groupBy().pivot("k", ["left_rows", "right_rows", "left_only_rows", "right_only_rows"]) \
        .agg(F.first("n")).select(
            F.lit(left_name).alias("left_table"), F.lit(right_name).alias("right_table"),
            F.lit(same_schema).alias("same_schema"),
            F.col("left_rows").cast("bigint"), F.col("right_rows").cast("bigint"),
            F.col("left_only_rows").cast("bigint"), F.col("right_only_rows").cast("bigint"),
            (F.lit(same_schema) & (F.col("left_only_rows") == 0)
             & (F.col("right_only_rows") == 0)).alias("is_copy"))


def table_copies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count`` and ``copy_of``, the other tables with the same columns and rows.

    Each table is read once and reduced to a fingerprint of its content: the
    number of rows and two sums over hashes of whole rows.  The order of rows
    doesn't matter, repeated rows do, and so do column names and types.
    """
    def fingerprint(name: str, df: DataFrame) -> DataFrame:
        missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
        row = [F.col(c) for c in df.columns] + [missing]
        sums = [F.coalesce(F.sum(F.xxhash64(F.lit(i), *row).cast("decimal(38,0)")), F.lit(0)) for i in range(2)]
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), *[x.alias(f"_{i}") for i, x in enumerate(sums)]) \
            .select(F.lit(name).alias("table_name"), "row_count", F.struct(
                F.lit(df.schema.simpleString()), "row_count", "_0", "_1").alias("_content"))

    alike = (union_all(fingerprint(name, df) for name, df in tables.items())
             .groupBy("_content").agg(F.collect_list("table_name").alias("_names")))
    return alike.select(F.explode("_names").alias("table_name"), F.col("_content.row_count").alias("row_count"), "_names") \
        .select("table_name", "row_count",
                F.sort_array(F.array_except("_names", F.array("table_name"))).alias("copy_of")).orderBy("table_name")
