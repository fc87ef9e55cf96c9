"""Connected groups of linked rows, found with joins and aggregations only.

Every round replaces the links of a node by links to the smallest node that it
knows of, first for its larger and then for its smaller neighbours.  The number
of rounds grows with the logarithm of the size of a group, not with its
diameter, and no group is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmart.operators.ranking import ensure_checkpoint_dir


_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the shuffle files of each query go as soon as it ends.

    Otherwise those of all steps fill the executors' disks until the last step ends.
    """
    before = spark.conf.get(_RELEASE, "false")
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE, before)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every linked node.

    Links have no direction; null ends, repeated links and links of a node with
    itself add nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    with released_shuffles(links.sparkSession):
        stars = _stars(links, F.col(left), F.col(right))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _stars(links: DataFrame, a: Column, b: Column) -> DataFrame:
    """Each linked node ``u`` but the smallest of its group, with that one as ``v``."""
    stars = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"),
                                                                            F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), "m")
        stars = smaller.unionByName(least).select("u", F.col("m").alias("v")).distinct().checkpoint()
    return stars
