"""Build jobs: validate grains, write new table versions, commit them together.

``publish`` is the only way results reach storage.  It checks every table's
grain first; if any check fails nothing is written and the previous versions
stay current.  Otherwise each table is written to a fresh version folder and
all of them become current with one commit (see ``staffmart.sources.store``).
Rerunning on the same input writes identical rows (load stamps aside), and a
run stopped half-way leaves the previous versions in place.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmart.operators.quality import grain_violations
from staffmart.plans import dimensions as dims
from staffmart.plans import marts, measures
from staffmart.sources.schema import SCHEMAS
from staffmart.sources.store import TableStore, Written, new_run_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Grain:
    """Unique keys of a table.  With ``hold_back``, rows that break them go to
    ``<table>_rejected`` instead of stopping the build."""

    keys: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    hold_back: bool = False


GRAINS: dict[str, Grain] = {
    "dim_specialty": Grain(("specialty_key",), ("specialty_key",)),
    "dim_region": Grain(("region_key",), ("region_key",)),
    "dim_recruiter_conformed": Grain(("recruiter_key",), ("recruiter_key",)),
    "fact_enterprise_health": Grain(("month_start_date",), ("month_start_date",)),
    "fact_spend_effectiveness": Grain(("month_start_date", "source_id", "campaign_id"),
                                      ("month_start_date", "source_id", "campaign_id"),
                                      hold_back=True),
    "fact_quality_stability": Grain(("month_start_date", "source_id"),
                                    ("month_start_date", "source_id")),
    "fact_offer_decline_reasons": Grain(("month_start_date", "source_id", "decline_reason"),
                                        ("month_start_date", "source_id", "decline_reason")),
    "fact_staffing_risk": Grain(("month_start_date", "region_key", "specialty_key"),
                                ("month_start_date", "region_key", "specialty_key")),
    "fact_recruiter_capacity": Grain(("month_start_date", "recruiter_key"),
                                     ("month_start_date", "recruiter_key")),
    "fact_hire_retention": Grain(("month_start_date", "source_id", "months_after_start"),
                                 ("month_start_date", "source_id", "months_after_start")),
    "fact_application_lifecycle": Grain(tuple(SCHEMAS["fact_application"].names), ("application_id",)),
    "fact_application_funnel": Grain(("month_start_date", "source_id", "stage"),
                                     ("month_start_date", "source_id", "stage")),
}

REFRESH_ORDER = ("dim_specialty", "dim_region", "dim_recruiter_conformed",
                 "fact_enterprise_health", "fact_spend_effectiveness", "fact_quality_stability",
                 "fact_offer_decline_reasons", "fact_staffing_risk", "fact_recruiter_capacity")


class GrainViolation(RuntimeError):
    """Grains are not unique (or a key part is NULL); none of the tables was written.

    ``violations`` has, for each failing table, a DataFrame of all its violating
    keys; the message names every table with their number and some examples.
    """

    def __init__(self, message: str, violations: Mapping[str, DataFrame]) -> None:
        super().__init__(message)
        self.violations = dict(violations)


def check_grains(tables: Mapping[str, DataFrame], grains: Mapping[str, Grain] | None = None,
                 examples: int = 5, parallel_jobs: int = 8) -> None:
    """Check every table that has a grain, then raise one ``GrainViolation`` for all that fail."""
    grains = grains or GRAINS
    bad = {name: grain_violations(df, grains[name].keys, grains[name].not_null)
           for name, df in tables.items() if name in grains}
    counts = dict(zip(bad, in_parallel(lambda df: df.count(), bad.values(), parallel_jobs),
                      strict=True))
    failing = {name: df for name, df in bad.items() if counts[name]}
    if failing:
        parts = []
        for name, df in failing.items():
            keys = grains[name].keys
            some = "; ".join(str(tuple(r[k] for k in keys)) for r in df.take(examples))
            parts.append(f"{name}: grain {keys} violated by {counts[name]} keys, such as {some}")
        raise GrainViolation("\n".join(parts), failing)


def hold_back(df: DataFrame, grain: Grain) -> tuple[DataFrame, DataFrame]:
    """The rows that keep the grain, and all rows whose key repeats or lacks a required part."""
    held = F.count(F.lit(1)).over(Window.partitionBy(*grain.keys)) > 1
    for key in grain.not_null:
        held = held | F.col(key).isNull()
    marked = df.withColumn("_held", held)
    return marked.where(~F.col("_held")).drop("_held"), marked.where("_held").drop("_held")


def _with_rejected(tables: Mapping[str, DataFrame],
                   grains: Mapping[str, Grain]) -> dict[str, DataFrame]:
    out = {}
    for name, df in tables.items():
        if name in grains and grains[name].hold_back:
            out[name], out[f"{name}_rejected"] = hold_back(df, grains[name])
        else:
            out[name] = df
    return out


def in_parallel(fn, items, workers: int):
    """Run ``fn`` over ``items`` as concurrent Spark jobs; results in input order."""
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def publish(store: TableStore, tables: Mapping[str, DataFrame],
            reports: Mapping[str, DataFrame] | None = None, run_id: str | None = None,
            grains: Mapping[str, Grain] | None = None, parallel_jobs: int = 8) -> list[Written]:
    """Check every grain, then write every table and report, then commit once.

    The tables are persisted first, so the grain checks, the reports derived
    from them and the writes all read one computation; a lost cached block is
    recomputed from lineage.  Independent checks and writes are submitted as
    concurrent Spark jobs (up to ``parallel_jobs``), so many small outputs do
    not queue behind each other.  Reports (profiling and validation result
    sets) are written with the run but have no grain to check.  Returns what
    was committed, with row counts.
    """
    run_id = run_id or new_run_id()
    grains = dict(GRAINS, **(grains or {}))
    cached = [df.persist() for df in tables.values()]
    tables = _with_rejected(tables, grains)
    try:
        check_grains(tables, grains, parallel_jobs=parallel_jobs)

        def write(item) -> Written:
            name, df = item
            w = store.write_version(name, df, run_id)
            count = df.count() if name in tables else store.spark.read.parquet(w.path).count()
            return Written(name, w.path, count)

        written = in_parallel(write, list(tables.items()) + list((reports or {}).items()),
                               parallel_jobs)
        store.commit(run_id, written)
    finally:
        for df in cached:
            df.unpersist()
    log.info("committed run %s: %s", run_id, [(w.table_name, w.row_count) for w in written])
    return written


class Dimensions:
    """The three conformed dimensions of one model, each built on first use.

    Region is built before recruiter (recruiters carry region keys); a job
    that needs only one dimension never builds the others.
    """

    def __init__(self, model: Mapping[str, DataFrame]) -> None:
        self.model = model

    @cached_property
    def region(self) -> DataFrame:
        return dims.dim_region(self.model)

    @cached_property
    def specialty(self) -> DataFrame:
        return dims.dim_specialty(self.model)

    @cached_property
    def recruiter(self) -> DataFrame:
        return dims.dim_recruiter(self.model, self.region)

    def build_all(self) -> Dimensions:
        """Build all three, the two independent ones concurrently."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda name: getattr(self, name), ("region", "specialty")))
        _ = self.recruiter
        return self

    def as_tables(self) -> dict[str, DataFrame]:
        return {"dim_specialty": self.specialty, "dim_region": self.region,
                "dim_recruiter_conformed": self.recruiter}


def build_dimensions(model: Mapping[str, DataFrame]) -> Dimensions:
    return Dimensions(model)


def build_marts(model: Mapping[str, DataFrame], d: Dimensions) -> dict[str, DataFrame]:
    return {
        "fact_enterprise_health": marts.enterprise_health(model),
        "fact_spend_effectiveness": marts.spend_effectiveness(model),
        "fact_quality_stability": marts.quality_stability(model),
        "fact_offer_decline_reasons": marts.offer_decline_reasons(model),
        "fact_staffing_risk": marts.staffing_risk(model, d.region, d.specialty),
        "fact_recruiter_capacity": marts.recruiter_capacity(model, d.recruiter),
    }


def validation_reports(model: Mapping[str, DataFrame], d: Dimensions,
                       built: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Validation result sets that accompany each build."""
    reports = {
        "report_region_conformance": dims.region_conformance(model, d.region),
        "report_recruiter_conformance": dims.recruiter_conformance(model, d.recruiter),
        "report_dimension_summary": dims.dimension_summary(d.specialty, d.region, d.recruiter),
        "report_specialty_listing": dims.specialty_listing(d.specialty),
        "report_region_listing": dims.region_listing(d.region),
        "report_recruiter_listing": dims.recruiter_listing(d.recruiter),
    }
    checks = {
        "fact_enterprise_health": ("report_health_recent_months", measures.health_recent_months),
        "fact_spend_effectiveness": ("report_spend_spot_check", measures.spend_spot_check),
        "fact_quality_stability": ("report_quality_spot_check", measures.quality_spot_check),
        "fact_offer_decline_reasons": ("report_reasons_spot_check", measures.reasons_spot_check),
        "fact_recruiter_capacity": ("report_capacity_latest_top", measures.capacity_latest_top),
    }
    for table, (name, check) in checks.items():
        if table in built:
            reports[name] = check(built[table])
    return reports


def build_and_publish(store: TableStore, model: Mapping[str, DataFrame],
                      tables: Mapping[str, DataFrame], d: Dimensions | None = None
                      ) -> tuple[dict[str, DataFrame], list[Written]]:
    """Publish ``tables`` with their validation reports; return the committed
    versions read back from storage (without the load stamp) and the commit."""
    reports: dict[str, DataFrame] = {}
    if d is not None:
        reports.update(validation_reports(model, d, tables))
    written = publish(store, tables, reports)
    by_name = {w.table_name: w for w in written}
    frames = {name: store.spark.read.parquet(by_name[name].path).drop("created_ts")
              for name in tables}
    return frames, written


def publish_profile(store: TableStore, model: Mapping[str, DataFrame]) -> list[Written]:
    """Profile the sources and commit the result sets as a run of their own."""
    from staffmart.plans.profile_pass import ProfilePass
    with ProfilePass(model) as run:
        results = run.results()
        return publish(store, {}, {"profile_sources": run.summary(results),
                                   **{f"profile_{k}": v for k, v in results.items()}})


def run_full_refresh(store: TableStore, model: Mapping[str, DataFrame]) -> DataFrame:
    """Profile, build dimensions, build marts, check all grains, write, commit.

    The profile is committed first, whatever it finds, so that it can be read
    when the build is refused.  Any grain violation fails the run before a
    dimension or mart is written.  Returns one row per written table with its
    row count.
    """
    publish_profile(store, model)
    d = build_dimensions(model).build_all()
    tables = {**d.as_tables(), **build_marts(model, d)}
    tables = {name: tables[name] for name in REFRESH_ORDER}
    _, written = build_and_publish(store, model, tables, d)
    counts = {w.table_name: w.row_count for w in written}
    rows = [(name, counts[name]) for name in REFRESH_ORDER]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")
