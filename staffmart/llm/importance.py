"""Quality rules: counts of words and repetition, and likeness to trusted text.

Two multinomial distributions over hashed word n-grams are estimated, one from
a trusted sample and one from the whole corpus.  The mean log-likelihood ratio
of a text's n-grams says whether it reads more like the trusted text or like
the rest; one fixed threshold decides for every document, so that reruns and
growing corpora treat a text alike as long as its distributions do.

Null counts as the empty text: no words, which fails the base rules.  Repeated
rows are judged alike; columns besides the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmart.llm.textbytes import Texts, mix, slices

BUCKETS = 10_000
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS.encode())] = True


def hashed_ngrams(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and of every pair of neighbours."""
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    same = owner[:-1] == owner[1:]
    return (np.concatenate([hashes, pairs[same]]) % np.uint64(BUCKETS)).astype(np.int64), \
        np.concatenate([owner, owner[:-1][same]])


def word_counts(t: Texts, starts: np.ndarray, hashes: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
    """The base counts of each text; see ``COUNTS``."""
    n = len(t)
    space = (t.data == 0x20) | ((t.data >= 0x09) & (t.data <= 0x0D))
    line_starts, line_ends = t.lines()
    filled = np.concatenate([[0], np.cumsum(~space)])
    spoken = filled[line_ends] > filled[line_starts]
    line_starts, line_ends = line_starts[spoken], line_ends[spoken]
    lines = t.text_of(line_starts)
    line_keys = mix(t.hashes(line_starts, line_ends) + lines.astype(np.uint64))
    order = np.argsort(line_keys, kind="stable")
    again = np.flatnonzero(line_keys[order][1:] == line_keys[order][:-1]) + 1

    same = owner[:-2] == owner[2:]
    windows = mix(hashes[:-2] * np.uint64(9) + hashes[1:-1] * np.uint64(3) + hashes[2:] + owner[2:].astype(np.uint64))
    at = np.flatnonzero(same)
    order3 = at[np.argsort(windows[at], kind="stable")]
    equal = windows[order3][1:] == windows[order3][:-1]
    twice = np.zeros(len(order3), dtype=bool)
    twice[1:] |= equal
    twice[:-1] |= equal
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(3):
        covered[order3[twice] + i] = True
    return {"n_words": np.bincount(owner, minlength=n),
            "word_chars": t.sums(~space & ((t.data & 0xC0) != 0x80)),
            "n_symbols": t.sums(_SYMBOL[t.data]),
            "n_dup_lines": np.bincount(lines[order[again]], minlength=n),
            "n_repeat_words": np.bincount(owner[covered], minlength=n)}


def train(docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000) -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted text over the whole corpus.

    ``trusted`` has the ids of trusted documents; at most ``max_trusted`` of
    them, picked by a hash, are used.  The corpus distribution counts every
    document.  A task sends one row for each bucket it has seen.
    """
    ids = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
           .withColumn("_trusted", F.lit(True)))
    source = docs.select("doc_id", F.col("text").alias("_text")).join(F.broadcast(ids), "doc_id", "left") \
        .select("_text", F.col("_trusted").isNotNull().alias("_trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "_text"):
                t = Texts.of(part.column("_text"))
                starts, ends = t.words()
                buckets, owner = hashed_ngrams(t.hashes(starts, ends), t.text_of(starts))
                good = part.column("_trusted").to_numpy(zero_copy_only=False)[owner]
                found[0] += np.bincount(buckets, minlength=BUCKETS)
                found[1] += np.bincount(buckets[good], minlength=BUCKETS)
        seen = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[0][seen]), pa.array(found[1][seen])],
                                         names=["bucket", "n_all", "n_trusted"])

    rows = (source.mapInArrow(count, "bucket bigint, n_all bigint, n_trusted bigint")
            .groupBy("bucket").agg(F.sum("n_all").alias("a"), F.sum("n_trusted").alias("t")).collect())
    counts = np.zeros((2, BUCKETS))
    for r in rows:
        counts[:, r["bucket"]] = r["a"], r["t"]
    return log_ratio(counts[0], counts[1])


def log_ratio(everywhere: np.ndarray, trusted: np.ndarray, prior: float = 10.0 * BUCKETS) -> np.ndarray:
    """Log ratio of two multinomials; 0 throughout if nothing is trusted.

    The trusted counts are smoothed with ``prior`` n-grams dealt out as in the
    corpus, so that a small trusted sample leaves the ratio near 0.
    """
    background = (everywhere + 1.0) / (everywhere.sum() + len(everywhere))
    return np.log((trusted + prior * background) / (trusted.sum() + prior)) - np.log(background)


def score(docs: DataFrame, ratio: np.ndarray, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document, its base counts and its mean ``log_ratio``."""
    columns = list(dict.fromkeys(keep))
    shared = docs.sparkSession.sparkContext.broadcast(ratio)
    source = docs.select(*columns, F.col("text").alias("_text"))
    schema = docs.select(*columns).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("log_ratio", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                counts, mean = judge(part.column("_text"), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                     pa.array(mean)], names=[*columns, *COUNTS, "log_ratio"])

    return source.mapInArrow(run, schema)


def judge(texts: pa.Array, ratio: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Base counts and mean log-likelihood ratio of each text."""
    t = Texts.of(texts)
    starts, ends = t.words()
    hashes, owner = t.hashes(starts, ends), t.text_of(starts)
    buckets, of = hashed_ngrams(hashes, owner)
    total = np.bincount(of, weights=ratio[buckets], minlength=len(t))
    return word_counts(t, starts, hashes, owner), total / np.maximum(np.bincount(of, minlength=len(t)), 1)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
