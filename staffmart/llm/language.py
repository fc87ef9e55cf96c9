"""Language identification with bit-sliced Bloom filters.

Every language has a Bloom filter of the n-grams that are typical of it.  The
filters share their hash functions and are stored as slices: for each position,
one bit for each language, in as many 64-bit integers as that takes.  Combining the integers of an
n-gram's positions by AND gives all languages that contain it at once.  The
number of n-grams found for each language, less the hits expected by chance
from how full its filter is, decides.

Texts without a letter, null and empty ones included, are ``und`` with score 0.
Repeated rows are labelled alike; columns besides the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffmart.llm.textbytes import Texts, mix, slices

GRAM = 4


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``GRAM`` bytes in lower case, and the text that holds it."""
    column = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    edge = pa.scalar("  ", pa.large_string())
    t = Texts.of(pc.binary_join_element_wise(edge, column, edge, pa.scalar("", pa.large_string())))
    n = max(0, len(t.data) - GRAM + 1)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM):
        h = (h << np.uint64(8)) | t.data[i:i + n]
    owner = np.repeat(np.arange(len(t)), np.diff(t.offsets))
    whole = owner[:n] == owner[GRAM - 1:]
    return mix(h[whole]), owner[:n][whole]


@dataclass
class LanguageModel:
    """Bit ``i % 64`` of ``slices[p, i // 64]`` is set if position ``p`` is set in the filter of ``languages[i]``."""

    languages: list[str]
    slices: np.ndarray
    n_hashes: int = 2

    def positions(self, grams: np.ndarray) -> list[np.ndarray]:
        size = np.uint64(len(self.slices))
        return [(grams >> np.uint64(24 * i)) % size for i in range(self.n_hashes)]

    def members(self, grams: np.ndarray) -> np.ndarray:
        """Bitmasks of the languages that contain each n-gram, one row for each."""
        found = None
        for p in self.positions(grams):
            found = self.slices[p] if found is None else found & self.slices[p]
        return found

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score from 0 to 1 of each text."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        grams, owner = _grams(texts)
        masks = self.members(grams)
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        shares = np.zeros((len(self.languages), len(texts)))
        for i in range(len(self.languages)):
            bit = (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            hits = np.bincount(owner, weights=bit, minlength=len(texts))
            chance = float(np.mean((self.slices[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1))) ** self.n_hashes
            shares[i] = np.clip((hits / total - chance) / max(1e-9, 1 - chance), 0, 1)
        best = shares.argmax(axis=0)
        score = shares.max(axis=0) / np.maximum(shares.sum(axis=0), 1e-9)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        return [self.languages[b] if ok else "und" for b, ok in zip(best, letters, strict=True)], score * letters


def fit(samples: dict[str, list[str]], size: int = 1 << 20, typical: float = 0.5) -> LanguageModel:
    """Fill the filters from sample texts of each language.

    A language gets the n-grams that occur in it at least ``typical`` times as
    often, relative to its text, as in the language where they are most common.
    """
    languages = sorted(samples)
    model = LanguageModel(languages, np.zeros((size, -(-len(languages) // 64)), dtype=np.uint64))
    counted = [np.unique(_grams(pa.array(samples[x], pa.large_string()))[0], return_counts=True) for x in languages]
    keys = np.unique(np.concatenate([k for k, _ in counted])) if counted else np.zeros(0, np.uint64)
    top = np.zeros(len(keys))
    rates = [n * (n > 1) / max(1, n.sum()) for _, n in counted]
    for (k, _), rate in zip(counted, rates, strict=True):
        at = np.searchsorted(keys, k)
        top[at] = np.maximum(top[at], rate)
    for i, ((k, _), rate) in enumerate(zip(counted, rates, strict=True)):
        for p in model.positions(k[(rate > 0) & (rate >= typical * top[np.searchsorted(keys, k)])]):
            model.slices[p, i // 64] |= np.uint64(1 << i % 64)
    return model


def train(docs: DataFrame, usable: Column, per_language: int = 1000) -> LanguageModel:
    """Fit a model on at most ``per_language`` texts of each language among the ``usable`` rows.

    The texts are those whose ids have the lowest hashes.  Only about twice as
    many rows as wanted are ranked, however many a language has: the rest lie
    above a bound that follows from the number of its texts.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    place = F.xxhash64("doc_id")
    rank = Window.partitionBy("lang").orderBy(place, "doc_id")
    ids = (known.select("doc_id", "lang").join(F.broadcast(counts), "lang")
           .where(place / F.lit(2.0 ** 64) + 0.5 <= F.lit(2.0 * per_language) / F.col("_n"))
           .withColumn("_rank", F.row_number().over(rank))
           .where(F.col("_rank") <= per_language).select("doc_id", F.col("lang").alias("_lang")).distinct())
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where(F.col("text").isNotNull()).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["text"])):
        samples.setdefault(row["_lang"], []).append(row["text"])
    return fit(samples)


def predict(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score``."""
    columns = list(dict.fromkeys(keep))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*columns, F.col("text").alias("_text"))
    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                languages, scores = shared.value.predict(part.column("_text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(languages, pa.string()),
                     pa.array(scores, pa.float64())], names=[*columns, "lang_pred", "score"])

    return source.mapInArrow(run, schema)
