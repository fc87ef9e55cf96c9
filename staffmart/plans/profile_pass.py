"""The profiling pass with one wide scan per source table.

Run one check at a time and the largest table is read once per check.  Here
every single-table check - volume, date coverage, key quality, lifecycle
rules, SLA flag checks and readiness - becomes an aggregate column of one
aggregation per table.  The one-row results are persisted and materialised
together, and every result set is shaped from them.  Only the checks that
need another table or a grouping (repeated keys, orphans, duplicate groups)
read columns of the sources again.  The result sets equal those of the individual checks in
``staffmart.plans.profiling``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmart.functions import clean, count_where, pct, trimmed
from staffmart.operators.quality import surplus_rows, union_all
from staffmart.plans import profiling
from staffmart.sources.schema import (
    COMPOSITE_KEYS,
    DATE_COLUMNS,
    LIFECYCLE_RULES,
    PRIMARY_KEYS,
    SOURCE_TABLES,
)

READINESS = {
    "fact_requisition": [("null", "open_date"), ("null", "close_date"), ("null", "recruiter_id"),
                         ("blank", "recruiter_id"), ("null", "role_id"), ("null", "facility_id")],
    "fact_offer": [("null", "offer_date"), ("null", "offer_status"), ("blank", "offer_status"),
                   ("null", "proposed_start_date")],
    "fact_hire_hris": [("null", "start_date"), ("null", "early_attrition_90d_flag")],
    "fact_stage_event": profiling.SLA_FIELDS,
}


def _stat_columns() -> dict[str, list[Column]]:
    cols: dict[str, list[Column]] = defaultdict(list)
    for t in SOURCE_TABLES:
        cols[t].append(F.count(F.lit(1)).cast("bigint").alias("rows"))
    for t, dates in DATE_COLUMNS.items():
        for k, c in enumerate(dates, 1):
            kind = "timestamp_ntz" if k == 1 else "date"
            cols[t] += [F.min(F.col(c).cast(kind)).alias(f"d{k}_min"),
                        F.max(F.col(c).cast(kind)).alias(f"d{k}_max")]
    for t, key in PRIMARY_KEYS.items():
        k = F.col(key)
        cols[t] += [count_where(k.isNull()).alias("pk_null"),
                    count_where(trimmed(k) == F.lit("")).alias("pk_blank")]
    for t, keys in COMPOSITE_KEYS.items():
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        cols[t].append(count_where(any_null).alias("ck_null"))
    for i, rule in enumerate(LIFECYCLE_RULES):
        cols[rule.table].append(count_where(F.expr(rule.predicate)).alias(f"rule_{i}"))
    actual, target, flag = (F.col(c) for c in profiling.SLA)
    measurable = actual.isNotNull() & target.isNotNull()
    on_time = actual <= target
    cols["fact_stage_event"] += [
        count_where(measurable & on_time & (flag == F.lit(False))).alias("sla_false_should_true"),
        count_where(measurable & ~on_time & (flag == F.lit(True))).alias("sla_true_should_false"),
        count_where(measurable).alias("sla_total"),
        count_where(measurable & (flag == F.lit(True))).alias("sla_met"),
        count_where(measurable & (actual > target)).alias("sla_late")]
    for t, measures in READINESS.items():
        for kind, c in measures:
            pred = F.col(c).isNull() if kind == "null" else trimmed(F.col(c)) == F.lit("")
            cols[t].append(count_where(pred).alias(f"{kind}_{c}"))
    declined = F.col("offer_status") == F.lit("Declined")
    cols["fact_offer"] += [count_where(declined).alias("declined"),
                           count_where(declined & clean("decline_reason").isNull())
                           .alias("declined_missing")]
    return cols


def table_stats(model: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every single-table check of each table in one row.

    Repeated keys are counted apart from the other checks, so the shuffle by
    key carries nothing but keys.
    """
    profiling._open(model)
    stats = {t: model[t].agg(*cols) for t, cols in _stat_columns().items()}
    for t, key in PRIMARY_KEYS.items():
        present = model[t].where(F.col(key).isNotNull())
        stats[t] = stats[t].withColumn("pk_dup", surplus_rows(present, F.col(key)))
    for t, keys in COMPOSITE_KEYS.items():
        parts = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in keys]
        stats[t] = stats[t].withColumn("ck_dup", surplus_rows(model[t], *parts))
    return stats


def _shape(stats: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    row_counts = union_all(
        stats[t].select(F.lit(t).alias("table_name"), F.col("rows").alias("row_count"))
        for t in SOURCE_TABLES).orderBy(F.col("row_count").desc(), "table_name")
    coverage = []
    for t, dates in DATE_COLUMNS.items():
        slots = []
        for k in range(1, 4):
            kind = "timestamp_ntz" if k == 1 else "date"
            for end in ("min", "max"):
                c = F.col(f"d{k}_{end}") if k <= len(dates) else F.lit(None).cast(kind)
                slots.append(c.alias(f"date_{k}_{end}"))
        coverage.append(stats[t].select(F.lit(t).alias("table_name"), *slots))
    pk = union_all(
        stats[t].select(F.lit(t).alias("table_name"), F.lit(k).alias("pk_column"),
                        F.col("rows").alias("total_rows"), F.col("pk_null").alias("null_pk"),
                        F.col("pk_blank").alias("blank_pk"), F.col("pk_dup").alias("duplicate_pk"))
        for t, k in PRIMARY_KEYS.items()).orderBy(
        F.col("duplicate_pk").desc(), F.col("null_pk").desc(), F.col("blank_pk").desc(),
        F.col("total_rows").desc(), "table_name")
    ck_table = next(iter(COMPOSITE_KEYS))
    composite = stats[ck_table].select(
        F.lit(ck_table).alias("table_name"), F.col("rows").alias("total_rows"),
        F.col("ck_null").alias("null_in_composite_key"),
        F.col("ck_dup").alias("duplicate_composite_key"))
    rules = union_all(
        stats[r.table].select(F.lit(r.check_id).alias("check_id"), F.lit(r.table).alias("table_name"),
                              F.lit(r.description).alias("check_description"),
                              F.col(f"rule_{i}").alias("bad_row_count"))
        for i, r in enumerate(LIFECYCLE_RULES)).orderBy(F.col("bad_row_count").desc(), "check_id")
    se = stats["fact_stage_event"]
    breakdown = union_all([
        se.select(F.lit("flag_false_but_should_be_true").alias("mismatch_type"),
                  F.col("sla_false_should_true").alias("row_count")),
        se.select(F.lit("flag_true_but_should_be_false").alias("mismatch_type"),
                  F.col("sla_true_should_false").alias("row_count"))]) \
        .where(F.col("row_count") > 0).orderBy("mismatch_type")

    def readiness(t: str, extra=()) -> DataFrame:
        return stats[t].select(F.lit(t).alias("table_name"), F.col("rows").alias("total_rows"),
                               *[pct(f"{kind}_{c}", "rows").alias(f"percentage_{kind}_{c}")
                                 for kind, c in READINESS[t]], *extra)

    hire = stats["fact_hire_hris"].select(
        F.lit("fact_hire_hris").alias("table_name"), F.col("rows").alias("total_rows"),
        pct("null_start_date", "rows").alias("percentage_null_start_date"),
        pct("null_early_attrition_90d_flag", "rows").alias("percentage_null_early_attrition_flag"))
    return {
        "row_counts": row_counts,
        "date_coverage": union_all(coverage),
        "primary_key_quality": pk,
        "composite_key_quality": composite,
        "rule_violations": rules,
        "sla_inconsistency": se.select(
            (F.col("sla_false_should_true") + F.col("sla_true_should_false"))
            .alias("inconsistent_sla_rows")),
        "sla_mismatch_breakdown": breakdown,
        "sla_totals": se.select(F.col("sla_total").alias("total_rows"),
                                F.col("sla_met").alias("flagged_met"),
                                F.col("sla_late").alias("actually_late")),
        "sla_percentages": se.select(
            pct("sla_met", "sla_total").alias("percentage_flagged_met_sla"),
            pct("sla_late", "sla_total").alias("percentage_late_based_on_elapsed_time")),
        "requisition_readiness": readiness("fact_requisition"),
        "offer_readiness": readiness("fact_offer", [
            F.col("declined_missing").alias("declined_missing_reason"),
            pct("declined_missing", "declined").alias("percentage_declined_missing_reason")]),
        "hire_readiness": hire,
        "sla_readiness": readiness("fact_stage_event"),
    }


class ProfilePass:
    """Materialised per-table statistics and the result sets shaped from them.

    Use as a context manager: the one-row statistics are persisted on entry
    (computed concurrently, one scan per table) and released on exit.
    """

    def __init__(self, model: Mapping[str, DataFrame], parallel_jobs: int = 8) -> None:
        self.model = model
        self.stats = table_stats(model)
        self.parallel_jobs = parallel_jobs

    def __enter__(self) -> ProfilePass:
        frames = [df.persist() for df in self.stats.values()]
        with ThreadPoolExecutor(max_workers=self.parallel_jobs) as pool:
            list(pool.map(lambda df: df.count(), frames))
        return self

    def __exit__(self, *exc) -> None:
        for df in self.stats.values():
            df.unpersist()

    def results(self) -> dict[str, DataFrame]:
        shaped = _shape(self.stats)
        shaped["orphan_counts"] = profiling.orphan_counts(self.model)
        shaped["duplicate_stage_events"] = profiling.duplicate_stage_events(self.model)
        return {name: shaped[name] for name in (
            "row_counts", "date_coverage", "primary_key_quality", "composite_key_quality",
            "orphan_counts", "rule_violations", "duplicate_stage_events", "sla_inconsistency",
            "sla_mismatch_breakdown", "sla_totals", "sla_percentages", "requisition_readiness",
            "offer_readiness", "hire_readiness", "sla_readiness")}

    def summary(self, results: Mapping[str, DataFrame] | None = None) -> DataFrame:
        return profiling.profile_summary(results or self.results())
