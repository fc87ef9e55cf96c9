"""Runnable jobs: one function per report or build, each taking a
``SparkSession`` and the location of the raw tables and returning a DataFrame.

Reports are lazy: nothing runs until the caller acts on the result.  Build
jobs (``build_*`` and ``run_full_refresh``) check grains, write new versions
to the table store named by ``spark.staffmart.store`` (default: under the
warehouse directory), commit them, and return the written table.

Measures that read a mart compute it from the raw tables in the same plan;
in a scheduled deployment they would read the published mart instead (see
``TableStore.read_current``) - the functions in ``measures`` take either.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmart.operators.calendar import months_between_bounds
from staffmart.operators.quality import table_copies
from staffmart.plans import dimensions as dims
from staffmart.plans import curation, funnel, lifecycle, marts, measures, outreach, profiling, trends
from staffmart.plans import refresh as rf
from staffmart.sources.loader import ingest_report, load_model
from staffmart.sources.schema import DELIVERED_TABLES, SCHEMAS
from staffmart.sources.store import TableStore

AS_OF = measures.DEFAULT_AS_OF


def _model(spark: SparkSession, location: str):
    return load_model(spark, location)


def _dims(model) -> rf.Dimensions:
    return rf.build_dimensions(model)


# --- ingestion and profiling ---------------------------------------------------------------------

def ingest_sources(spark: SparkSession, location: str) -> DataFrame:
    """Open the twelve tables with their declared schemas (failing on a
    mismatch), register them as temporary views under their own names for
    later SQL, and report rows and declared columns per table."""
    model = _model(spark, location)
    report = ingest_report(model)
    for name in model:
        model[name].createOrReplaceTempView(name)
    return report


def row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows of every raw table, largest first."""
    return profiling.row_counts(_model(spark, location))


def date_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Earliest and latest value of each date column per table."""
    return profiling.date_coverage(_model(spark, location))


def primary_key_quality(spark: SparkSession, location: str) -> DataFrame:
    """NULL, blank and duplicate values of each single-column key, worst first."""
    return profiling.primary_key_quality(_model(spark, location))


def composite_key_quality(spark: SparkSession, location: str) -> DataFrame:
    """Missing parts and duplicates of the job-board (date, source, campaign) key."""
    return profiling.composite_key_quality(_model(spark, location))


def orphan_counts(spark: SparkSession, location: str) -> DataFrame:
    """Child rows whose foreign key matches no parent, per relationship."""
    return profiling.orphan_counts(_model(spark, location))


def rule_violations(spark: SparkSession, location: str) -> DataFrame:
    """Rows breaking each lifecycle and time-order rule, most violations first."""
    return profiling.rule_violations(_model(spark, location))


def duplicate_stage_events(spark: SparkSession, location: str) -> DataFrame:
    """The fifty largest groups of stage events repeating the same content."""
    return profiling.duplicate_stage_events(_model(spark, location))


def sla_inconsistency(spark: SparkSession, location: str) -> DataFrame:
    """Stage events whose SLA flag contradicts days in stage versus target."""
    return profiling.sla_inconsistency(_model(spark, location))


def sla_mismatch_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """The two directions of a wrong SLA flag."""
    return profiling.sla_mismatch_breakdown(_model(spark, location))


def sla_totals(spark: SparkSession, location: str) -> DataFrame:
    """Measurable stage events, those flagged met and those actually late."""
    return profiling.sla_totals(_model(spark, location))


def sla_percentages(spark: SparkSession, location: str) -> DataFrame:
    """The SLA totals as percentages of measurable stage events."""
    return profiling.sla_percentages(_model(spark, location))


def requisition_readiness(spark: SparkSession, location: str) -> DataFrame:
    """NULL and blank shares of the requisition fields behind backlog KPIs."""
    return profiling.requisition_readiness(_model(spark, location))


def offer_readiness(spark: SparkSession, location: str) -> DataFrame:
    """NULL and blank shares of offer fields, and declines without a reason."""
    return profiling.offer_readiness(_model(spark, location))


def hire_readiness(spark: SparkSession, location: str) -> DataFrame:
    """NULL shares of hire start dates and early-attrition flags."""
    return profiling.hire_readiness(_model(spark, location))


def sla_readiness(spark: SparkSession, location: str) -> DataFrame:
    """NULL shares of the stage-event SLA fields."""
    return profiling.sla_readiness(_model(spark, location))


def data_completeness_by_month(spark: SparkSession, location: str) -> DataFrame:
    """SLA field completeness of stage events per event month."""
    return profiling.data_completeness_by_month(_model(spark, location))


def profile_sources(spark: SparkSession, location: str) -> DataFrame:
    """The profiling pass (one scan per table for the single-table checks),
    written to the store; returns the per-table summary."""
    from staffmart.plans.profile_pass import ProfilePass
    with ProfilePass(_model(spark, location)) as run:
        results = run.results()
        reports = {"profile_sources": run.summary(results),
                   **{f"profile_{k}": v for k, v in results.items()}}
        written = rf.publish(TableStore(spark), {}, reports)
    path = next(w.path for w in written if w.table_name == "profile_sources")
    return spark.read.parquet(path).drop("created_ts").orderBy("table_name")


def compare_tables(spark: SparkSession, location: str) -> DataFrame:
    """Which tables of a delivery are copies of each other under another name."""
    return table_copies({name: spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
                         for name in DELIVERED_TABLES})


def curate_sources(spark: SparkSession, location: str) -> DataFrame:
    """Split every source table into clean and quarantined rows, written to the
    store with the reasons; returns the number of each per table."""
    return curation.curate_sources(TableStore(spark), load_model(spark, location, tables=SCHEMAS))


# --- dimensions ---------------------------------------------------------------------------------

def _publish_one(spark: SparkSession, name: str, table: DataFrame,
                 reports: dict[str, DataFrame]) -> DataFrame:
    written = rf.publish(TableStore(spark), {name: table}, reports)
    path = next(w.path for w in written if w.table_name == name)
    return spark.read.parquet(path).drop("created_ts")


def build_dim_specialty(spark: SparkSession, location: str) -> DataFrame:
    """Build, validate and publish the conformed specialty dimension."""
    model = _model(spark, location)
    d = _dims(model).build_all()
    return _publish_one(spark, "dim_specialty", d.specialty, {
        "report_dimension_summary": dims.dimension_summary(d.specialty, d.region, d.recruiter),
        "report_specialty_listing": dims.specialty_listing(d.specialty)}).orderBy("specialty_key")


def build_dim_region(spark: SparkSession, location: str) -> DataFrame:
    """Build, validate and publish the conformed region dimension."""
    model = _model(spark, location)
    d = _dims(model).build_all()
    return _publish_one(spark, "dim_region", d.region, {
        "report_region_conformance": dims.region_conformance(model, d.region),
        "report_dimension_summary": dims.dimension_summary(d.specialty, d.region, d.recruiter),
        "report_region_listing": dims.region_listing(d.region)}).orderBy("region_key")


def build_dim_recruiter(spark: SparkSession, location: str) -> DataFrame:
    """Build, validate and publish the conformed recruiter dimension."""
    model = _model(spark, location)
    d = _dims(model).build_all()
    return _publish_one(spark, "dim_recruiter_conformed", d.recruiter, {
        "report_recruiter_conformance": dims.recruiter_conformance(model, d.recruiter),
        "report_dimension_summary": dims.dimension_summary(d.specialty, d.region, d.recruiter),
        "report_recruiter_listing": dims.recruiter_listing(d.recruiter)}) \
        .select(*dims.RECRUITER_COLUMNS).orderBy("recruiter_key")


def region_conformance(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned region values that match no region member."""
    model = _model(spark, location)
    return dims.region_conformance(model, dims.dim_region(model))


def recruiter_conformance(spark: SparkSession, location: str) -> DataFrame:
    """Trimmed recruiter ids on facts that match no recruiter member."""
    model = _model(spark, location)
    return dims.recruiter_conformance(model, _dims(model).recruiter)


def dimension_summary(spark: SparkSession, location: str) -> DataFrame:
    """Members, Unknown rows and recruiters lacking a region key per dimension."""
    d = _dims(_model(spark, location)).build_all()
    return dims.dimension_summary(d.specialty, d.region, d.recruiter)


def specialty_listing(spark: SparkSession, location: str) -> DataFrame:
    """The first fifty specialty members by key."""
    return dims.specialty_listing(dims.dim_specialty(_model(spark, location)))


def region_listing(spark: SparkSession, location: str) -> DataFrame:
    """Every region member by name, Unknown last."""
    return dims.region_listing(dims.dim_region(_model(spark, location)))


def recruiter_listing(spark: SparkSession, location: str) -> DataFrame:
    """The first fifty recruiter members by name and id, Unknown last."""
    return dims.recruiter_listing(_dims(_model(spark, location)).recruiter)


def requisition_conformed_keys(spark: SparkSession, location: str) -> DataFrame:
    """Every requisition with its conformed region, specialty and recruiter keys."""
    model = _model(spark, location)
    d = _dims(model)
    return dims.requisition_conformed_keys(model, d.region, d.specialty, d.recruiter)


# --- calendar and enterprise health -----------------------------------------------------------

def date_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Earliest and latest activity date, the bounds of the reporting calendar."""
    return marts.activity_bounds(_model(spark, location))


def month_spine(spark: SparkSession, location: str) -> DataFrame:
    """Every month between the activity bounds with its first and last day."""
    return marts.reporting_months(_model(spark, location)).orderBy("month_start_date")


def open_reqs_month_end(spark: SparkSession, location: str) -> DataFrame:
    """Requisitions open at each month end of the reporting calendar."""
    return marts.open_reqs_month_end(_model(spark, location)).orderBy("month_start_date")


def time_to_fill_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Closures and mean days to fill per close month."""
    return marts.time_to_fill_monthly(_model(spark, location)).orderBy("month_start_date")


def offer_acceptance_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Offers decided and accepted per offer month, with the acceptance rate."""
    return marts.offer_acceptance_monthly(_model(spark, location)).orderBy("month_start_date")


def sla_compliance_monthly(spark: SparkSession, location: str) -> DataFrame:
    """SLA compliance of stage events per event month."""
    return marts.sla_compliance_monthly(_model(spark, location)).orderBy("month_start_date")


def build_fact_enterprise_health(spark: SparkSession, location: str) -> DataFrame:
    """Build, check and publish the monthly enterprise health mart."""
    health = marts.enterprise_health(_model(spark, location))
    return _publish_one(spark, "fact_enterprise_health", health, {
        "report_health_recent_months": measures.health_recent_months(health)}) \
        .orderBy("month_start_date")


def health_recent_months(spark: SparkSession, location: str) -> DataFrame:
    """The twenty latest months of the enterprise health mart."""
    return measures.health_recent_months(marts.enterprise_health(_model(spark, location)))


def quarterly_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Enterprise health rolled up to calendar quarters."""
    model = _model(spark, location)
    return measures.quarterly_rollup(marts.enterprise_health(model), model) \
        .orderBy("quarter_start_date")


def median_time_to_fill(spark: SparkSession, location: str) -> DataFrame:
    """Exact median days to fill per close month."""
    return measures.median_time_to_fill(_model(spark, location)).orderBy("month_start_date")


def approx_time_to_fill_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of days to fill per month."""
    return measures.approx_time_to_fill_quantiles(_model(spark, location)) \
        .orderBy("month_start_date")


def sla_compliance_by_stage(spark: SparkSession, location: str) -> DataFrame:
    """SLA compliance per event month and stage entered."""
    return measures.sla_compliance_by_stage(_model(spark, location))


def time_to_fill_by_specialty(spark: SparkSession, location: str) -> DataFrame:
    """Closures and mean days to fill per close month and conformed specialty."""
    model = _model(spark, location)
    d = _dims(model)
    return measures.time_to_fill_by_specialty(model, d.region, d.specialty)


def stage_activity_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Events and distinct applications per month and event type."""
    return measures.stage_activity_monthly(_model(spark, location))


# --- spend ----------------------------------------------------------------------------------------

def spend_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Job-board totals per month, source and campaign."""
    return marts.spend_monthly(_model(spark, location))


def applications_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Applications per apply month, source and campaign."""
    return marts.applications_monthly(_model(spark, location))


def attributed_offers_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Offers attributed to their application's source and campaign per month."""
    return marts.attributed_offers_monthly(_model(spark, location))


def attributed_hires_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Hires attributed to their application's source and campaign per month."""
    return marts.attributed_hires_monthly(_model(spark, location))


def build_fact_spend_effectiveness(spark: SparkSession, location: str) -> DataFrame:
    """Build, check and publish the monthly spend mart.

    Undated rows and rows with a repeated key are held back from the mart and
    written to ``fact_spend_effectiveness_rejected``; both are returned.
    """
    spend = marts.spend_effectiveness(_model(spark, location))
    written = rf.publish(TableStore(spark), {"fact_spend_effectiveness": spend}, {
        "report_spend_spot_check": measures.spend_spot_check(spend)})
    paths = [w.path for w in written if w.table_name.startswith("fact_")]
    return spark.read.parquet(*paths).drop("created_ts")


def spend_spot_check(spark: SparkSession, location: str) -> DataFrame:
    """Top twenty-five spend mart rows by newest month, then highest spend."""
    return measures.spend_spot_check(marts.spend_effectiveness(_model(spark, location)))


def spend_grain_violations(spark: SparkSession, location: str) -> DataFrame:
    """Spend mart keys that repeat or lack a month."""
    from staffmart.operators.quality import grain_violations
    keys = ("month_start_date", "source_id", "campaign_id")
    return grain_violations(marts.spend_effectiveness(_model(spark, location)), keys,
                            ("month_start_date",))


def latest_cost_per_hire(spark: SparkSession, location: str,
                         as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Cost per hire of the latest month up to the reporting date that has one."""
    return measures.latest_cost_per_hire(marts.spend_effectiveness(_model(spark, location)), as_of)


def period_change(spark: SparkSession, location: str) -> DataFrame:
    """Month-over-month and year-over-year change of monthly spend per source."""
    return measures.spend_period_change(marts.spend_effectiveness(_model(spark, location)))


def rolling_average(spark: SparkSession, location: str) -> DataFrame:
    """Trailing three-calendar-month average of monthly spend per source."""
    return measures.spend_rolling_average(marts.spend_effectiveness(_model(spark, location)))


# --- quality and stability ------------------------------------------------------------------------

def early_attrition_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Hires, early leavers and mean rating per start month and source."""
    return marts.early_attrition_monthly(_model(spark, location))


def offer_declines_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Offers, declines and decline rate per offer month and source."""
    return marts.offer_declines_monthly(_model(spark, location))


def build_fact_quality_stability(spark: SparkSession, location: str) -> DataFrame:
    """Build, check and publish the monthly hire-quality mart."""
    quality = marts.quality_stability(_model(spark, location))
    return _publish_one(spark, "fact_quality_stability", quality, {
        "report_quality_spot_check": measures.quality_spot_check(quality)})


def build_fact_offer_decline_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Build, check and publish the monthly decline-reason mart."""
    reasons = marts.offer_decline_reasons(_model(spark, location))
    return _publish_one(spark, "fact_offer_decline_reasons", reasons, {
        "report_reasons_spot_check": measures.reasons_spot_check(reasons)})


def quality_spot_check(spark: SparkSession, location: str) -> DataFrame:
    """Top twenty-five quality mart rows by newest month, then hires and offers."""
    return measures.quality_spot_check(marts.quality_stability(_model(spark, location)))


def reasons_spot_check(spark: SparkSession, location: str) -> DataFrame:
    """Top twenty-five decline-reason rows by newest month, then declines."""
    return measures.reasons_spot_check(marts.offer_decline_reasons(_model(spark, location)))


def decline_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Declines in the quality mart against the decline-reason mart."""
    model = _model(spark, location)
    return measures.decline_reconciliation(marts.quality_stability(model),
                                           marts.offer_decline_reasons(model))


def agency_reliance(spark: SparkSession, location: str) -> DataFrame:
    """Share of hires sourced through agencies per month."""
    return measures.agency_reliance(marts.quality_stability(_model(spark, location))) \
        .orderBy("month_start_date")


def channel_mix(spark: SparkSession, location: str) -> DataFrame:
    """Hires, hire share, spend and cost per hire by source type."""
    model = _model(spark, location)
    return measures.channel_mix(marts.quality_stability(model), marts.spend_effectiveness(model),
                                model["dim_source"])


def stability_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Hire volume, attrition and decline rates for paid and unpaid sources."""
    return measures.stability_by_segment(marts.quality_stability(_model(spark, location)))


def decline_reason_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Decline reasons ranked by count with their share of all declines."""
    return measures.decline_reason_ranking(marts.offer_decline_reasons(_model(spark, location))) \
        .orderBy("reason_rank", "decline_reason")


# --- staffing risk and capacity -------------------------------------------------------------------

def _risk(model, d: rf.Dimensions) -> DataFrame:
    return marts.staffing_risk(model, d.region, d.specialty)


def build_fact_staffing_risk(spark: SparkSession, location: str) -> DataFrame:
    """Build, check and publish the monthly staffing-risk mart."""
    model = _model(spark, location)
    return _publish_one(spark, "fact_staffing_risk", _risk(model, _dims(model)), {})


def build_fact_recruiter_capacity(spark: SparkSession, location: str) -> DataFrame:
    """Build, check and publish the monthly recruiter-capacity mart."""
    model = _model(spark, location)
    capacity = marts.recruiter_capacity(model, _dims(model).recruiter)
    return _publish_one(spark, "fact_recruiter_capacity", capacity, {
        "report_capacity_latest_top": measures.capacity_latest_top(capacity)})


def risk_heatmap(spark: SparkSession, location: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Specialty-by-region backlog of one month with specialty totals and ranks."""
    model = _model(spark, location)
    d = _dims(model)
    risk = marts.staffing_risk_in(model, d.region, d.specialty, [measures.as_date(as_of)])
    return measures.risk_heatmap(risk, as_of)


def rural_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Monthly rural and non-rural backlog with the rural share."""
    model = _model(spark, location)
    return measures.rural_comparison(_risk(model, _dims(model))).orderBy("month_start_date")


def over_capacity_summary(spark: SparkSession, location: str) -> DataFrame:
    """Recruiters over capacity per month among those with a target."""
    model = _model(spark, location)
    return measures.over_capacity_summary(marts.recruiter_capacity(model, _dims(model).recruiter)) \
        .orderBy("month_start_date")


def workload_pareto(spark: SparkSession, location: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Recruiters of one month ranked by load with the cumulative share."""
    model = _model(spark, location)
    recruiters = _dims(model).recruiter
    loads = marts.recruiter_capacity_in(model, recruiters, [F.lit(measures.as_date(as_of))])
    return measures.workload_pareto(marts.in_calendar(model, loads), recruiters, as_of) \
        .orderBy("load_rank")


def capacity_latest_top(spark: SparkSession, location: str) -> DataFrame:
    """The twenty-five heaviest recruiter loads in the latest month."""
    model = _model(spark, location)
    _, latest = months_between_bounds(marts.activity_bounds(model))
    return measures.capacity_latest_top(marts.recruiter_capacity_in(model, _dims(model).recruiter, [latest]))


def backlog_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Month-end backlog of the health, risk and capacity marts compared."""
    model = _model(spark, location)
    d = _dims(model)
    return measures.backlog_reconciliation(
        marts.enterprise_health(model), _risk(model, d), marts.recruiter_capacity(model, d.recruiter)
    ).orderBy("month_start_date")


# --- leadership view and full refresh -------------------------------------------------------------

def executive_snapshot(spark: SparkSession, location: str,
                       as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Headline figures for one reporting month."""
    model = _model(spark, location)
    return measures.executive_snapshot(
        marts.health_in(model, [measures.as_date(as_of)]), measures.median_time_to_fill(model),
        marts.spend_effectiveness(model), marts.hires_by_source(model), as_of)


def run_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Profile, build and publish every dimension and mart; report rows written."""
    return rf.run_full_refresh(TableStore(spark), _model(spark, location))


# --- streaming ------------------------------------------------------------------------------------

def _stream_input(location: str, table: str) -> str:
    """The table inside the source folder, be it one file or a folder of part files.

    The first letter is a pattern, so that the stream looks for the table anew
    in every batch instead of taking its path for a folder.
    """
    return f"{location.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def streaming_sla_compliance(spark: SparkSession, location: str) -> DataFrame:
    """Monthly SLA compliance maintained incrementally from the stage-event stream."""
    from staffmart.streaming import StreamPaths, sla_compliance_stream
    source = _stream_input(location, "fact_stage_event")
    paths = StreamPaths.for_job(spark, "sla_compliance", source)
    return sla_compliance_stream(spark, source, paths).orderBy("month_start_date")


def streaming_spend_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly job-board totals maintained incrementally from the daily-activity stream."""
    from staffmart.streaming import StreamPaths, spend_monthly_stream
    source = _stream_input(location, "fact_job_board_daily")
    paths = StreamPaths.for_job(spark, "spend_monthly", source)
    return spend_monthly_stream(spark, source, paths)


def streaming_duplicate_stage_events(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate stage-event groups maintained incrementally from the event stream."""
    from staffmart.streaming import StreamPaths, duplicate_events_stream
    source = _stream_input(location, "fact_stage_event")
    paths = StreamPaths.for_job(spark, "duplicate_stage_events", source)
    return duplicate_events_stream(spark, source, paths)


# --- further drill-downs --------------------------------------------------------------------------

def stage_dwell_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Days spent per pipeline stage by month: where candidates wait longest."""
    return measures.stage_dwell_monthly(_model(spark, location))


def time_to_fill_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Closures and mean time-to-fill per close month and conformed region."""
    model = _model(spark, location)
    d = _dims(model)
    return measures.time_to_fill_by_region(model, d.region, d.specialty)


def sla_compliance_by_recruiter(spark: SparkSession, location: str) -> DataFrame:
    """Monthly SLA compliance per conformed recruiter."""
    model = _model(spark, location)
    return measures.sla_compliance_by_recruiter(model, _dims(model).recruiter)


def offer_acceptance_speed_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Days from offer to acceptance per offer month and application source."""
    return marts.offer_acceptance_speed_monthly(_model(spark, location))


# --- trends and findings --------------------------------------------------------------------------

def campaign_performance(spark: SparkSession, location: str) -> DataFrame:
    """Spend, outcomes and unit costs of each campaign per month and to date."""
    return trends.campaign_performance(_model(spark, location))


def backlog_trend(spark: SparkSession, location: str) -> DataFrame:
    """Month-end backlog per region and specialty against the month and the year before."""
    model = _model(spark, location)
    return trends.backlog_trend(_risk(model, _dims(model)), marts.activity_bounds(model))


def recruiter_workload_trend(spark: SparkSession, location: str) -> DataFrame:
    """Month-end workload of each recruiter against the month before."""
    model = _model(spark, location)
    return trends.recruiter_workload_trend(marts.recruiter_capacity(model, _dims(model).recruiter))


def kpi_on_clean_data(spark: SparkSession, location: str) -> DataFrame:
    """How far defects in the data move the KPIs: each monthly figure before and after curation."""
    store = TableStore(spark)
    _, written = curation.curate(store, load_model(spark, location, tables=SCHEMAS))
    return trends.kpi_differences(_model(spark, location), curation.curated_model(store, written))


def insights_summary(spark: SparkSession, location: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Key findings of one month with their values a year before."""
    model, d = _model(spark, location), _dims(_model(spark, location))
    now = measures.as_date(as_of)
    months = [now, trends.year_before(now)]
    return trends.insights_summary(
        marts.health_in(model, months), measures.median_time_to_fill(model), marts.spend_effectiveness(model),
        marts.hires_by_source(model), marts.staffing_risk_in(model, d.region, d.specialty, months), now)


def build_fact_application_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Build, check and publish the monthly funnel of applications by source and stage."""
    return _publish_one(spark, "fact_application_funnel", funnel.application_funnel(_model(spark, location)), {})


def stage_sequence_breaks(spark: SparkSession, location: str) -> DataFrame:
    """Stage events recorded from a stage that their application was not in, per pair of stages."""
    return funnel.stage_sequence_breaks(_model(spark, location))


# --- single records -------------------------------------------------------------------------------

def build_fact_application_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    """Build, check and publish the history of each application, from applying to early attrition."""
    model = _model(spark, location)
    d = _dims(model)
    table = lifecycle.application_lifecycle(model, d.region, d.specialty, d.recruiter)
    return _publish_one(spark, "fact_application_lifecycle", table, {})


def requisition_worklist(spark: SparkSession, location: str,
                         as_of: _dt.date | str = lifecycle.EXTRACT_DATE) -> DataFrame:
    """Open requisitions with their age, start target and applications still in progress."""
    model = _model(spark, location)
    d = _dims(model)
    return lifecycle.requisition_worklist(model, d.region, d.specialty, d.recruiter, measures.as_date(as_of))


def build_fact_hire_retention(spark: SparkSession, location: str,
                              as_of: _dt.date | str = lifecycle.EXTRACT_DATE) -> DataFrame:
    """Build, check and publish the share of hires still employed after 3 to 24 months."""
    table = lifecycle.hire_retention(_model(spark, location), measures.as_date(as_of))
    return _publish_one(spark, "fact_hire_retention", table, {})


# --- outreach -------------------------------------------------------------------------------------

def profile_outreach(spark: SparkSession, location: str) -> DataFrame:
    """Volume, time range, key quality and dangling references of the outreach extract."""
    return outreach.profile_outreach(load_model(spark, location, tables=SCHEMAS))


def outreach_engagement_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Outreach events and distinct candidates per month, recruiter and campaign."""
    return outreach.outreach_engagement_monthly(load_model(spark, location, tables=SCHEMAS))


def outreach_conversion_monthly(spark: SparkSession, location: str) -> DataFrame:
    """People first contacted for a requisition in each month, and how many then applied."""
    return outreach.outreach_conversion_monthly(load_model(spark, location, tables=SCHEMAS))
