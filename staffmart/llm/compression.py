"""Shared parts of the classifiers that compare compressed sizes.

Text compresses better with a zstandard dictionary built from text like it.
The classifiers compress the same bytes with two dictionaries and turn the
difference in size into a probability with a small calibrated logistic model.
"""

from __future__ import annotations

import numpy as np
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compressor(content: bytes, *, trained: bool, window: int, level: int = 5) -> zstd.ZstdCompressor:
    """A compressor primed with a dictionary, without per-frame overhead.

    ``trained`` dictionaries carry statistics of single bytes besides their
    content; the others match content only.
    """
    kind = zstd.DICT_TYPE_FULLDICT if trained else zstd.DICT_TYPE_RAWCONTENT
    params = zstd.ZstdCompressionParameters.from_level(
        level, source_size=window, dict_size=len(content), format=zstd.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstd.ZstdCompressionDict(content, dict_type=kind)
    words.precompute_compress(compression_params=params)
    return zstd.ZstdCompressor(dict_data=words, compression_params=params)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 60) -> np.ndarray:
    """Weights (intercept last) of a logistic model, by damped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = logistic(x, w)
        gradient = x.T @ (p - y) + penalty * w
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curvature, gradient)
        w -= step * min(1.0, 4.0 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Probability of label 1; ``x`` has a column for each weight."""
    return 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> dict[int, list[str]]:
    """Up to ``per_class`` texts for each of the labels 0 and 1, the same in every run.

    The ids are picked from the narrow label table first, in the order of a
    hash, so at most ``2 * per_class`` ids are broadcast to the scan of the texts.
    """
    ids = None
    for value in (0, 1):
        some = (labels.where(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("_label"))
                .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        ids = some if ids is None else ids.unionByName(some)
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(ids), "doc_id").select("doc_id", "text", "_label").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return {value: [r["text"] for r in rows if r["_label"] == value] for value in (0, 1)}


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept away from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold
