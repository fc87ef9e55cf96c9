"""How applications move through the recruiting stages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmart.functions import count_where, exact_ratio, month_start
from staffmart.plans.marts import UNKNOWN


def application_funnel(model: Mapping[str, DataFrame]) -> DataFrame:
    """Applications of each month and source that ever reached a stage, and their share.

    Repeated applications and events count once.  Every application also gives
    a row without a stage, so the size of its month comes from the same pass.
    """
    cohort = ["month_start_date", "source_id"]
    applications = (model["fact_application"]
                    .where(F.col("apply_date").isNotNull() & F.col("application_id").isNotNull())
                    .select(month_start("apply_date").alias("month_start_date"),
                            F.coalesce("source_id", F.lit(UNKNOWN)).alias("source_id"), "application_id")
                    .distinct())
    reached = (model["fact_stage_event"].where(F.col("application_id").isNotNull())
               .groupBy("application_id").agg(F.collect_set("to_stage").alias("stages")))
    none = F.array(F.lit(None).cast("string"))
    counts = (applications.join(reached, "application_id", "left")
              .select(*cohort, F.explode(F.concat(none, F.coalesce("stages", F.array().cast("array<string>"))))
                      .alias("stage"))
              .groupBy(*cohort, "stage").agg(F.count(F.lit(1)).alias("applications_reached")))
    size = F.max(F.when(F.col("stage").isNull(), F.col("applications_reached")))
    return (counts.withColumn("cohort_applications", size.over(Window.partitionBy(*cohort)))
            .where(F.col("stage").isNotNull())
            .select(*cohort, "stage", "cohort_applications", "applications_reached",
                    exact_ratio("applications_reached", "cohort_applications", 4).alias("reach_rate")))


def stage_sequence_breaks(model: Mapping[str, DataFrame]) -> DataFrame:
    """Events recorded from a stage that their application was not in at that time.

    An application is in the stage of its latest earlier move; of moves at the
    same time, each will do.  Events are counted per time and pair of stages
    first, so repeated rows cost nothing later.  Grouping by time and looking
    back both use the partitioning by application.
    """
    source, target = F.col("from_stage"), F.col("to_stage")
    moved = F.when(target.isNotNull() & ~source.eqNullSafe(target), target)
    times = (model["fact_stage_event"]
             .where(F.col("application_id").isNotNull() & F.col("event_ts").isNotNull())
             .groupBy("application_id", "event_ts", "from_stage", "to_stage")
             .agg(F.count(F.lit(1)).alias("n"))
             .repartition("application_id")
             .groupBy("application_id", "event_ts")
             .agg(F.collect_list(F.struct("from_stage", "to_stage", "n")).alias("events"),
                  F.collect_set(moved).alias("stages")))
    earlier = (Window.partitionBy("application_id").orderBy("event_ts")
               .rowsBetween(Window.unboundedPreceding, -1))
    stages = F.last(F.when(F.size("stages") > 0, F.col("stages")), ignorenulls=True).over(earlier)
    in_stage = F.when(F.col("current").isNull(), source.isNull()).otherwise(
        F.coalesce(F.array_contains("current", source), F.lit(False)))
    return (times.select("events", stages.alias("current"))
            .select("current", F.inline("events"))
            .groupBy("from_stage", "to_stage")
            .agg(F.sum("n").alias("event_count"),
                 F.sum(F.when(in_stage, 0).otherwise(F.col("n"))).alias("out_of_sequence_events"))
            .withColumn("out_of_sequence_rate", exact_ratio("out_of_sequence_events", "event_count", 4)))
