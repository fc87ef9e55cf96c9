"""Every job with a reference query must return exactly the rows the DuckDB
query returns over the same tables, on regular data and on the small table
copies with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from staffmart.plans import jobs
from staffmart.plans.refresh import GrainViolation
from tests import oracle

NAMES = oracle.reference_names()

# On the copies with repeated keys these builds must refuse to publish.
REFUSED_ON_ODD = {"build_fact_quality_stability", "run_full_refresh"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, data_root, name):
    location = os.path.join(data_root, "sf0.01")
    message = oracle.compare(getattr(jobs, name)(spark, location), location, name)
    assert message is None, message


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, data_root, name):
    location = os.path.join(data_root, "odd")
    if name in REFUSED_ON_ODD:
        with pytest.raises(GrainViolation):
            getattr(jobs, name)(spark, location)
        return
    message = oracle.compare(getattr(jobs, name)(spark, location), location, name)
    assert message is None, message
