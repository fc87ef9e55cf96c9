"""Source profiling pass of the recruiting model.

Each function reads the typed source tables of a ``Model`` and returns one
report DataFrame.  ``profile_sources`` runs all of them and condenses the
results into one row per source table.  Profiling reports; it never blocks a
later build.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.functions import count_where, pct
from staffmart.operators import quality as q
from staffmart.operators import references
from staffmart.sources.loader import Model
from staffmart.sources.schema import (
    COMPOSITE_KEYS,
    DATE_COLUMNS,
    FOREIGN_KEYS,
    LIFECYCLE_RULES,
    PRIMARY_KEYS,
    SOURCE_TABLES,
    STAGE_EVENT_CONTENT,
)

SLA = ("days_in_previous_stage", "sla_days_target", "sla_met_flag")


def _open(model: Mapping[str, DataFrame], names=SOURCE_TABLES) -> None:
    if isinstance(model, Model):
        model.open_all(names)


def row_counts(model: Mapping[str, DataFrame]) -> DataFrame:
    _open(model)
    return q.row_counts({t: model[t] for t in SOURCE_TABLES})


def date_coverage(model: Mapping[str, DataFrame]) -> DataFrame:
    _open(model)
    return q.date_coverage(model, DATE_COLUMNS)


def primary_key_quality(model: Mapping[str, DataFrame]) -> DataFrame:
    _open(model)
    return q.primary_key_quality(model, PRIMARY_KEYS)


def composite_key_quality(model: Mapping[str, DataFrame]) -> DataFrame:
    name, keys = next(iter(COMPOSITE_KEYS.items()))
    return q.composite_key_quality(model[name], name, keys)


def orphan_counts(model: Mapping[str, DataFrame]) -> DataFrame:
    _open(model)
    return references.orphan_counts(model, FOREIGN_KEYS)


def rule_violations(model: Mapping[str, DataFrame]) -> DataFrame:
    return q.rule_violations(model, LIFECYCLE_RULES)


def duplicate_stage_events(model: Mapping[str, DataFrame], top: int = 50) -> DataFrame:
    """The ``top`` largest groups of stage events repeating the same content."""
    return q.duplicate_groups(model["fact_stage_event"], STAGE_EVENT_CONTENT, top=top)


def sla_inconsistency(model: Mapping[str, DataFrame]) -> DataFrame:
    return q.flag_inconsistency(model["fact_stage_event"], *SLA)


def sla_mismatch_breakdown(model: Mapping[str, DataFrame]) -> DataFrame:
    return q.flag_mismatch_breakdown(model["fact_stage_event"], *SLA)


def sla_totals(model: Mapping[str, DataFrame]) -> DataFrame:
    return q.flag_totals(model["fact_stage_event"], *SLA)


def sla_percentages(model: Mapping[str, DataFrame]) -> DataFrame:
    return q.flag_percentages(model["fact_stage_event"], *SLA)


def requisition_readiness(model: Mapping[str, DataFrame]) -> DataFrame:
    return q.null_rates(model["fact_requisition"], "fact_requisition", [
        ("null", "open_date"), ("null", "close_date"), ("null", "recruiter_id"),
        ("blank", "recruiter_id"), ("null", "role_id"), ("null", "facility_id")])


def offer_readiness(model: Mapping[str, DataFrame]) -> DataFrame:
    declined = F.col("offer_status") == F.lit("Declined")
    missing, missing_pct = q.conditional_completeness(declined, F.col("decline_reason"))
    return q.null_rates(model["fact_offer"], "fact_offer", [
        ("null", "offer_date"), ("null", "offer_status"), ("blank", "offer_status"),
        ("null", "proposed_start_date")],
        extra=[missing.alias("declined_missing_reason"),
               missing_pct.alias("percentage_declined_missing_reason")])


def hire_readiness(model: Mapping[str, DataFrame]) -> DataFrame:
    total = F.count(F.lit(1))
    return model["fact_hire_hris"].agg(
        total.cast("bigint").alias("total_rows"),
        pct(count_where(F.col("start_date").isNull()), total).alias("percentage_null_start_date"),
        pct(count_where(F.col("early_attrition_90d_flag").isNull()), total)
        .alias("percentage_null_early_attrition_flag"),
    ).select(F.lit("fact_hire_hris").alias("table_name"), "*")


SLA_FIELDS = [("null", "sla_days_target"), ("null", "sla_met_flag"),
              ("null", "days_in_previous_stage")]


def sla_readiness(model: Mapping[str, DataFrame]) -> DataFrame:
    return q.null_rates(model["fact_stage_event"], "fact_stage_event", SLA_FIELDS)


def data_completeness_by_month(model: Mapping[str, DataFrame]) -> DataFrame:
    """SLA field completeness of stage events per event month (NULL month kept)."""
    from staffmart.functions import month_start
    return q.null_rates(model["fact_stage_event"], None, SLA_FIELDS,
                        by=[month_start("event_ts").alias("month_start_date")]) \
        .orderBy(F.col("month_start_date").asc_nulls_first())


def compare_tables(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    return q.compare_tables(left, right, left_name, right_name)


def profiling_result_sets(model: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every profiling report, by name."""
    _open(model)
    return {
        "row_counts": row_counts(model),
        "date_coverage": date_coverage(model),
        "primary_key_quality": primary_key_quality(model),
        "composite_key_quality": composite_key_quality(model),
        "orphan_counts": orphan_counts(model),
        "rule_violations": rule_violations(model),
        "duplicate_stage_events": duplicate_stage_events(model),
        "sla_inconsistency": sla_inconsistency(model),
        "sla_mismatch_breakdown": sla_mismatch_breakdown(model),
        "sla_totals": sla_totals(model),
        "sla_percentages": sla_percentages(model),
        "requisition_readiness": requisition_readiness(model),
        "offer_readiness": offer_readiness(model),
        "hire_readiness": hire_readiness(model),
        "sla_readiness": sla_readiness(model),
    }


def profile_summary(results: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source table combining volumes, key quality, orphans and rules.

    Built from the per-check result sets (each a handful of rows), so the
    summary adds no extra scans of the sources.
    """
    counts = results["row_counts"].select("table_name", "row_count")
    pk = results["primary_key_quality"].select("table_name", "null_pk", "blank_pk", "duplicate_pk")
    ck = results["composite_key_quality"].select(
        "table_name", F.col("null_in_composite_key").alias("null_pk"),
        F.lit(0).cast("bigint").alias("blank_pk"),
        F.col("duplicate_composite_key").alias("duplicate_pk"))
    orphans = (results["orphan_counts"]
               .select(F.split("tablenames_and_foreign_key", " -> ")[0].alias("table_name"),
                       "orphan_count")
               .groupBy("table_name").agg(F.sum("orphan_count").cast("bigint").alias("orphan_rows")))
    rules = (results["rule_violations"].groupBy("table_name")
             .agg(F.sum("bad_row_count").cast("bigint").alias("rule_violations")))
    return (counts.join(pk.unionByName(ck), "table_name", "left")
            .join(orphans, "table_name", "left")
            .join(rules, "table_name", "left")
            .select("table_name", "row_count", "null_pk", "blank_pk", "duplicate_pk",
                    F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.coalesce("rule_violations", F.lit(0)).cast("bigint").alias("rule_violations"))
            .orderBy("table_name"))


def profile_sources(model: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The per-table summary and every profiling result set it was built from."""
    results = profiling_result_sets(model)
    return profile_summary(results), results
