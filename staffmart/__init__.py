"""Spark-native data-quality checks, conformed dimensions and monthly KPI marts
for a recruiting operation.

The package is a set of plain functions from DataFrames to DataFrames:

* ``staffmart.functions``  - column expressions shared by every job (label
  cleaning, month keys, exactly rounded ratios).
* ``staffmart.sources``    - declared source schemas, the typed loader and the
  versioned table store used to publish results.
* ``staffmart.operators``  - generic operators that work on any table:
  profiling checks, label conformance, calendars, ranking, period maths.
* ``staffmart.plans``      - the recruiting model: profiling pass, dimensions,
  marts, dashboard measures and the full refresh.
* ``staffmart.streaming``  - incremental versions of the monthly roll-ups.
"""

__version__ = "0.1.0"
