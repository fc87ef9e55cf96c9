"""Exact ratios against Python's decimal arithmetic on random inputs."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from staffmart.functions import clean, exact_ratio, mean_of, month_start, pct


def test_exact_ratio_matches_decimal_half_up(spark):
    rnd = random.Random(11)
    rows = [(rnd.randrange(-10**12, 10**12), rnd.randrange(-3, 10**9)) for _ in range(3000)]
    rows += [(1, 32), (201, 200), (-23, 2), (5, 0), (None, 3), (3, None), (10**15, 7)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = df.select("n", "d", exact_ratio("n", "d", 4, precision=30).alias("r"),
                    mean_of("n", "d", 2, precision=20).alias("m")).collect()
    for row in got:
        n, d = row.n, row.d
        if n is None or d is None or d <= 0:
            assert row.r is None and row.m is None
            continue
        exact = Decimal(n) / Decimal(d)
        want4 = exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        want2 = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.r == want4, (n, d)
        assert row.m == want2, (n, d)


def test_percentages_and_money(spark):
    df = spark.createDataFrame([(1, 3, Decimal("201.00"), 200), (2, 3, Decimal("0.05"), 2)],
                               "n bigint, d bigint, spend decimal(18,2), k bigint")
    got = df.select(pct("n", "d").alias("p"),
                    exact_ratio("spend", "k", 2, numerator_scale=2, precision=18).alias("c")).collect()
    assert [(r.p, r.c) for r in got] == [(Decimal("33.33"), Decimal("1.01")),
                                         (Decimal("66.67"), Decimal("0.03"))]


def test_clean_trims_spaces_only_and_month_start_drops_time(spark):
    import datetime as dt
    # Made-up labels with tabs and a no-break space for the test.
    df = spark.createDataFrame([("  West ", dt.datetime(2024, 2, 29, 23, 59, 59)),
                                ("\tWest", dt.datetime(2024, 3, 1)), ("   ", None),
                                ("West ", None)], "s string, ts timestamp_ntz")
    got = df.select(clean("s").alias("c"), month_start("ts").alias("m")).collect()
    assert [r.c for r in got] == ["West", "\tWest", None, "West "]
    assert [r.m for r in got][:2] == [dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    assert df.select(F.count_distinct(clean("s"))).first()[0] == 3
