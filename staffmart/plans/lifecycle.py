"""From single records to KPIs: the history of each application, open work, and retention of hires."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmart.functions import exact_ratio, month_start
from staffmart.operators.conform import unknown_key
from staffmart.plans.dimensions import conformed_requisitions
from staffmart.plans.marts import sums_by_source

EXTRACT_DATE = _dt.date(2026, 3, 31)
ENDED = ("Hired", "Rejected", "Withdrawn")
CHECKPOINTS = (3, 6, 12, 24)  # months after the start of a hire


def _stages(events: DataFrame) -> DataFrame:
    """Per application, its latest move to another stage and its latest event.

    Of several moves at one time, the stage that comes last in binary order counts.
    """
    moved = (F.col("event_ts").isNotNull() & F.col("to_stage").isNotNull()
             & ~F.col("to_stage").eqNullSafe(F.col("from_stage")))
    return (events.where(F.col("application_id").isNotNull()).groupBy("application_id")
            .agg(F.max(F.when(moved, F.struct("event_ts", "to_stage"))).alias("_move"),
                 F.max("event_ts").alias("last_event_ts"))
            .select("application_id", F.col("_move.to_stage").alias("current_stage"),
                    F.col("_move.event_ts").alias("last_move_ts"), "last_event_ts"))


def _any(condition: Column) -> Column:
    return F.coalesce(F.max(condition), F.lit(False))


def application_lifecycle(model: Mapping[str, DataFrame], regions: DataFrame, specialties: DataFrame,
                          recruiters: DataFrame) -> DataFrame:
    """One row per different application row with an id, from applying to early attrition.

    Stages, offers and hires are reduced to one row per application first, so
    repeated or reordered rows change nothing and nothing is multiplied.
    """
    apps = (model["fact_application"].where(F.col("application_id").isNotNull())
            .repartition("application_id").distinct())
    offers = model["fact_offer"].groupBy("application_id").agg(
        F.min("offer_date").alias("first_offer_date"),
        _any(F.col("offer_status") == "Accepted").alias("offer_accepted"))
    hires = model["fact_hire_hris"].groupBy("application_id").agg(
        F.min("start_date").alias("start_date"), F.lit(True).alias("is_hired"),
        _any(F.col("early_attrition_90d_flag")).alias("left_early"))
    dims = {"region_key": regions, "specialty_key": specialties, "recruiter_key": recruiters}
    keys = (conformed_requisitions(model, regions, specialties, recruiters).where(F.col("req_id").isNotNull())
            .groupBy("req_id").agg(*[F.min(k).alias(k) for k in dims]))
    joined = (apps.join(_stages(model["fact_stage_event"]), "application_id", "left")
              .join(offers, "application_id", "left").join(hires, "application_id", "left")
              .join(keys, "req_id", "left"))
    return joined.select(
        *model["fact_application"].columns,
        *[F.coalesce(k, unknown_key(dim, k)).cast("bigint").alias(k) for k, dim in dims.items()],
        "current_stage", "last_move_ts", "first_offer_date",
        F.coalesce("offer_accepted", F.lit(False)).alias("offer_accepted"), "start_date",
        F.coalesce("is_hired", F.lit(False)).alias("is_hired"), F.coalesce("left_early", F.lit(False)).alias("left_early"),
        F.datediff("first_offer_date", "apply_date").alias("days_to_offer"),
        F.datediff("start_date", "apply_date").alias("days_to_start"))


def requisition_worklist(model: Mapping[str, DataFrame], regions: DataFrame, specialties: DataFrame,
                         recruiters: DataFrame, as_of: _dt.date = EXTRACT_DATE,
                         threshold_days: int = 60) -> DataFrame:
    """Requisitions open on ``as_of`` with their age, start target and applications still in progress.

    An application counts once however often it repeats, and is in progress
    until it is hired, rejected or withdrawn.
    """
    today = F.lit(as_of)
    is_open = (F.col("open_date") <= today) & (F.col("close_date").isNull() | (F.col("close_date") > today))
    reqs = conformed_requisitions(
        {"fact_requisition": model["fact_requisition"].where(is_open).distinct(),
         "dim_facility": model["dim_facility"], "dim_role": model["dim_role"]}, regions, specialties, recruiters)
    events = model["fact_stage_event"].where(F.col("event_ts") < F.lit(as_of + _dt.timedelta(days=1)))
    progress = (model["fact_application"]
                .where(F.col("req_id").isNotNull() & F.col("application_id").isNotNull()
                       & (F.col("apply_date").isNull() | (F.col("apply_date") <= today)))
                .select("req_id", "application_id").distinct().join(_stages(events), "application_id", "left")
                .groupBy("req_id").agg(
                    F.count_if(~F.coalesce(F.col("current_stage").isin(*ENDED), F.lit(False))).alias("live_applications"),
                    F.max("last_event_ts").alias("last_activity_ts")))
    age = F.datediff(today, "open_date")
    return reqs.join(progress, "req_id", "left").select(
        "req_id", "status", "open_date", *[F.col(k).cast("bigint").alias(k) for k in
                                           ("region_key", "specialty_key", "recruiter_key")],
        age.alias("age_days"), (age > threshold_days).alias("is_over_threshold"),
        F.datediff("target_start_date", today).alias("days_to_target_start"),
        F.coalesce("live_applications", F.lit(0)).cast("bigint").alias("live_applications"), "last_activity_ts")


def hire_retention(model: Mapping[str, DataFrame], as_of: _dt.date = EXTRACT_DATE) -> DataFrame:
    """Share of each month's and source's hires still employed 3, 6, 12 and 24 months after their start.

    Only hires whose checkpoint has passed by ``as_of`` are observed.  Hires are
    counted per application before they meet the applications' sources.
    """
    counts = []
    for months in CHECKPOINTS:
        checkpoint = F.add_months("start_date", months)
        stayed = F.col("termination_date").isNull() | (F.col("termination_date") > checkpoint)
        counts += [F.count_if(checkpoint <= F.lit(as_of)).alias(f"observed_{months}"),
                   F.count_if((checkpoint <= F.lit(as_of)) & stayed).alias(f"retained_{months}")]
    hires = (model["fact_hire_hris"].where(F.col("start_date").isNotNull())
             .groupBy("application_id", month_start("start_date").alias("month_start_date")).agg(*counts))
    rows = F.array(*[F.struct(F.lit(m).alias("months_after_start"), F.col(f"observed_{m}").alias("hires_observed"),
                              F.col(f"retained_{m}").alias("hires_retained")) for m in CHECKPOINTS])
    return (sums_by_source(model, hires).select("month_start_date", "source_id", F.inline(rows))
            .where(F.col("hires_observed") > 0)
            .withColumn("retention_rate", exact_ratio("hires_retained", "hires_observed", 4)))
