"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order.  A document's virtual
finish time is the number of tokens its source has queued up to and including
it, divided by the source's target.  Taking all documents of all sources in the
order of these times serves every source in proportion to its target at any
moment, so the order is cut where the total budget is spent.  Sources whose
target exceeds their size queue their documents again, in the same order.

Rows that share a document id and a source count as one document.  Null texts
have no tokens; empty documents are never taken.  A null source is a source of
its own and comes last.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.operators.ranking import ensure_checkpoint_dir, running_total

TOKEN = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float], budget: float, max_repeats: int) -> np.ndarray:
    """Tokens that each source should give.

    The budget is shared by weight; no source gives more than ``max_repeats``
    times its size, and what it can't give is shared among the others.
    """
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    limits = max_repeats * sizes
    found, open_ = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while open_.any():
        share = max(0.0, budget - found[~open_].sum()) * weights[open_] / weights[open_].sum()
        over = share > limits[open_]
        if not over.any():
            found[open_] = share
            break
        full = np.flatnonzero(open_)[over]
        found[full] = limits[full]
        open_[full] = False
    return found


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3,
        seed: int = 17) -> DataFrame:
    """How often the mix takes each document, as ``repeats``, with sizes and targets.

    ``weights`` are given to the sources in the order of their names, from the
    start again when they run out.  ``share`` is the part of all tokens that the
    mix may hold.  The driver only sees one row for each source.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).alias("size"))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size")).checkpoint())
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    budget = int(share * sum(sizes))
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], budget, max_repeats)
    before = np.cumsum([0, *sizes[:-1]]) if sizes else []
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], int(r["size"]), float(t), int(b)) for r, t, b in zip(sources, wanted, before, strict=True)],
        "_source string, source_size bigint, target double, _before bigint")

    queue = running_total(sized, [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), F.col("doc_id")),
                                  F.col("doc_id")], "size", "_row", "_queued")
    queue = queue.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    served = (queue.where((F.col("size") > 0) & (F.col("target") > 0))
              .select("doc_id", "source", "size", F.explode(rounds).alias("_round"), "source_size", "target",
                      (F.col("_queued") - F.col("_before")).alias("_queued"))
              .withColumn("_finish", (F.col("_round") * F.col("source_size") + F.col("_queued")) / F.col("target")))
    cut = running_total(served, [F.col("_finish"), F.col("source"), F.col("doc_id")], "size", "_place", "_total")
    taken = (cut.where(F.col("_total") <= budget).groupBy("doc_id", "source").agg(F.count("*").alias("repeats"))
             .select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), "repeats"))
    return (queue.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc"))
                       & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("repeats", F.lit(0)).alias("repeats")))


def apply_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as many times as it is taken."""
    taken = mixed.where(F.col("repeats") > 0).select("doc_id", "source", "repeats")
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["doc_id"]) & docs["source"].eqNullSafe(taken["source"]))
    row = F.struct(*(docs[c] for c in docs.columns))
    return joined.select(F.explode(F.array_repeat(row, taken["repeats"].cast("int"))).alias("row")).select("row.*")
