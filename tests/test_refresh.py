"""The full refresh writes every table once per run, reruns give identical
tables, and a grain violation anywhere leaves the previous versions current."""

from __future__ import annotations

import os

import pytest

from staffmart.plans import refresh as rf
from staffmart.sources.loader import load_model
from staffmart.sources.store import TableStore


def content(df):
    return sorted((tuple(r) for r in df.drop("created_ts").collect()), key=str)


def test_refresh_is_complete_and_repeatable(spark, data_root, store_root):
    store = TableStore(spark, store_root)
    model = load_model(spark, os.path.join(data_root, "sf0.01"))
    report = {r.table_name: r.row_count for r in rf.run_full_refresh(store, model).collect()}
    assert list(report) == list(rf.REFRESH_ORDER)
    first = {name: content(store.read_current(name)) for name in rf.REFRESH_ORDER}
    assert {n: len(rows) for n, rows in first.items()} == report
    rf.run_full_refresh(store, load_model(spark, os.path.join(data_root, "sf0.01")))
    second = {name: content(store.read_current(name)) for name in rf.REFRESH_ORDER}
    assert first == second
    health = store.read_current("fact_enterprise_health")
    capacity = store.read_current("fact_recruiter_capacity")
    risk = store.read_current("fact_staffing_risk")
    from staffmart.plans.measures import backlog_reconciliation
    assert all(r.is_consistent for r in backlog_reconciliation(health, risk, capacity).collect())
    reports = {r.table_name for r in store.history().collect()}
    assert "profile_sources" in reports and "report_region_conformance" in reports


def test_refresh_with_a_bad_grain_replaces_nothing(spark, data_root, store_root):
    store = TableStore(spark, store_root)
    good = load_model(spark, os.path.join(data_root, "sf0.01"))
    rf.run_full_refresh(store, good)
    before = {name: store.current_path(name) for name in rf.REFRESH_ORDER}
    odd = load_model(spark, os.path.join(data_root, "odd"))
    with pytest.raises(rf.GrainViolation) as err:
        rf.run_full_refresh(store, odd)
    failing = err.value.violations
    assert "fact_quality_stability" in failing
    assert "fact_spend_effectiveness" not in failing  # its undated rows are held back instead
    for name, keys in failing.items():
        assert f"{name}: grain {rf.GRAINS[name].keys} violated by {keys.count()} keys" in str(err.value)
    profiles = [r for r in store.history().collect() if r.table_name == "profile_sources"]
    assert len(profiles) == 2  # the refused refresh left its profile
    assert {name: store.current_path(name) for name in rf.REFRESH_ORDER} == before
