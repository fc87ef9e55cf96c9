"""Commits of runs that overlap."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from staffmart.sources.store import TableStore, Written, new_run_id


def test_overlapping_commits_all_stand_in_the_log(spark, store_root):
    runs = [new_run_id() for _ in range(24)]

    def commit(run):
        TableStore(spark, store_root).commit(run, [Written("t", f"/made/up/{run}", 1), Written(f"t-{run}", "/x", 2)])

    with ThreadPoolExecutor(max_workers=24) as pool:
        list(pool.map(commit, runs))
    store = TableStore(spark, store_root)
    assert sorted(r.run_id for r in store.history().collect()) == sorted(runs * 2)
    assert all(store.current_path(f"t-{run}") == "/x" for run in runs[:3])
    assert store.current_path("t").startswith("/made/up/")
    assert store.current_path("other") is None
