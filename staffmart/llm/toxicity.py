"""Toxicity from compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on toxic
text.  The toxic one continues the ordinary one with the wording that is
far more common in toxic documents than elsewhere, so
that ordinary windows compress to the same length with either and a window is
shorter with the toxic dictionary only where it holds toxic wording.  Both
lengths are taken for every short window of a text, and a logistic model
calibrated on labelled documents that no dictionary has seen turns the gains
into a probability.

Null and empty texts have no window and get the probability of a text without
any gain.  Repeated rows are scored alike; columns besides the text are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.llm.compression import compressor, fit_logistic, labelled_sample, logistic

WINDOW = 128
STEP = 112
GRAM = 6


@dataclass
class ToxicityModel:
    """Dictionaries of ordinary and toxic text, and the calibration of their difference."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray
    _pair: tuple | None = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"_pair": None}

    def gains(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, for each window."""
        if self._pair is None:
            self._pair = tuple(compressor(d, trained=False, window=WINDOW).compress
                               for d in (self.ordinary, self.toxic))
        plain, toxic = self._pair
        data = (" " + (text or "").lower()).encode()
        return np.array([len(plain(w)) - len(toxic(w))
                         for w in (data[i:i + WINDOW] for i in range(0, max(1, len(data) - WINDOW + STEP), STEP))])

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return logistic(np.array([[*_features(self.gains(t)), 1.0] for t in texts]).reshape(-1, 3), self.weights)


def _features(gains: np.ndarray) -> tuple[float, float]:
    won = gains[gains > 0]
    return (float(np.log1p(won.sum())), float(np.log1p(won.sum()) - np.log1p(len(gains))))


def fit(ordinary: list[str], toxic: list[str], dictionary_bytes: int = 32_768) -> ToxicityModel:
    """Train both dictionaries on two thirds of the samples and calibrate on the rest.

    With no sample of a class, every text gets the share of toxic samples.
    """
    if not ordinary or not toxic:
        rate = np.log((len(toxic) + 0.01) / (len(ordinary) + 0.01)) if ordinary or toxic else -5.0
        return ToxicityModel(b"", b"", np.array([0.0, 0.0, rate]))
    train = [[t for i, t in enumerate(x) if i % 3] or x for x in (ordinary, toxic)]
    common = _common_content(train[0], dictionary_bytes)
    marked = _marked_spans(*train, size=dictionary_bytes)
    model = ToxicityModel(common, b" " * 16 + marked + common, np.zeros(3))
    rest = [[t for i, t in enumerate(x) if not i % 3] for x in (ordinary, toxic)]
    x = np.array([_features(model.gains(t)) for t in rest[0] + rest[1]])
    model.weights = fit_logistic(x, np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])]), ridge=0.1)
    return model


def _common_content(texts: list[str], size: int) -> bytes:
    samples = [data[i:i + 256] for t in texts for data in [(" " + t.lower()).encode()] for i in range(0, len(t), 4096)]
    try:
        return zstd.train_dictionary(size, samples).as_bytes()
    except zstd.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(samples)[-size:]


def _joined(texts: list[str]) -> np.ndarray:
    """The bytes of the texts in a row, with spaces before and after."""
    return np.frombuffer(" ".join([" " * 16, *(" ".join(x.lower().split()) for x in texts), " " * 16]).encode(), np.uint8)


def _grams(data: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash of the bytes at each position, and of what stands around them, ``size`` positions at a time."""
    for start in range(0, len(data) - GRAM - 16, size):
        part = data[start:start + size + GRAM + 16]
        n = len(part) - GRAM - 16
        h = np.zeros(n, dtype=np.uint64)
        for i in range(GRAM):
            h = (h << np.uint64(8)) | part[8 + i:8 + i + n]
        inner = np.zeros(n, dtype=bool)  # a space between two words
        for i in range(1, GRAM - 1):
            inner |= part[8 + i:8 + i + n] == 0x20
        around = np.zeros(n, dtype=np.uint64)
        for i in (*range(8), *range(8 + GRAM, 16 + GRAM)):
            around = around * np.uint64(0x9E3779B97F4A7C15) + part[i:i + n]
        yield np.where(inner, np.uint64(0), h), around


def _contexts(data: np.ndarray, shares: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences and in how many different surroundings each occurs, so that copies count once.

    The sequences are counted in ``shares``, dealt by a hash, so that the arrays stay small beside the texts.
    """
    counted = []
    for share in range(shares):
        found = []
        for h, around in _grams(data):
            mine = (h > 0) & ((h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(shares) == share)
            found.append((h[mine], around[mine]))
        h, around = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64),) * 2
        order = np.lexsort((around, h))
        h, around = h[order], around[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (around[1:] != around[:-1])
        counted.append(np.unique(h[new], return_counts=True))
    keys, counts = (np.concatenate(x) for x in zip(*counted, strict=True))
    order = np.argsort(keys)
    return keys[order], counts[order]


def _marked_spans(ordinary: list[str], toxic: list[str], size: int, ratio: float = 8.0,
                  evidence: float = 22.0) -> bytes:
    """The wording typical of toxic texts, most frequent last.

    A byte sequence is typical if it is ``ratio`` times as frequent in toxic
    texts and a likelihood-ratio test gives at least ``evidence``.  Overlapping
    sequences are joined to the words or stems that they stand for.
    """
    plain_keys, plain_found = _contexts(_joined(ordinary))
    data = _joined(toxic)
    keys, found = _contexts(data)
    if not len(plain_keys) or not len(keys):
        return b""
    at = np.minimum(np.searchsorted(plain_keys, keys), len(plain_keys) - 1)
    elsewhere = np.where(plain_keys[at] == keys, plain_found[at], 0)
    share = found.sum() / (found.sum() + plain_found.sum())
    both = found + elsewhere
    g2 = 2 * (found * np.log(found / (both * share))
              + elsewhere * np.log(np.maximum(elsewhere, 1) / (both * (1 - share))))
    typical = keys[(found / share > ratio * elsewhere / (1 - share)) & (g2 > evidence)]
    hit = np.concatenate([[False], *(np.isin(h, typical) for h, _ in _grams(data)), [False]]).astype(np.int8)
    data = data[8:]
    edges = np.diff(hit)
    spans = Counter(data[a:b + GRAM - 1].tobytes()
                    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True))
    chosen: list[bytes] = []
    for span, _ in sorted(spans.items(), key=lambda x: (-x[1], x[0])):
        if size < len(span):
            break
        if not any(span in x for x in chosen):
            chosen.append(span)
            size -= len(span)
    return b"".join(chosen[::-1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Fit a model on at most ``per_class`` labelled texts of either class."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    return fit(sample[0], sample[1])


def score(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its ``score`` from 0 to 1."""
    columns = list(dict.fromkeys(keep))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*columns, F.col("text").alias("_text"))
    schema = docs.select(*columns).schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(scores, pa.float64())],
                                             names=[*columns, "score"])

    return source.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents whose probability of being toxic is below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(batch.column("text").to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)
