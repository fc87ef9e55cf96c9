"""Text quality from compressed size.

One zstandard dictionary is trained on text labelled good and one on text
labelled bad.  Every block of a text is compressed with both; the difference of
the sizes, divided by the length of the text, says which kind of text it is
closer to.  A logistic model calibrated on labelled documents that no
dictionary has seen turns it into a probability.

Null and empty texts have no difference and get the probability of an ordinary
text without any.  Repeated rows are scored alike;
columns besides the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.llm.compression import compressor, fit_logistic, labelled_sample, logistic

BLOCK = 1024


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and the calibration of their difference."""

    bad: bytes
    good: bytes
    weights: np.ndarray
    _pair: tuple | None = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"_pair": None}

    def features(self, text: str | None) -> tuple[float, ...]:
        """Normalised size difference, that of the worst block, the better ratio, and 1."""
        data = (text or "").encode()
        if not data or not self.good:
            return (0.0, 0.0, 0.7, 1.0)
        if self._pair is None:
            self._pair = tuple(compressor(d, trained=True, window=BLOCK, level=3).compress
                               for d in (self.bad, self.good))
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        bad, good = (np.array([len(c(b)) for b in blocks]) for c in self._pair)
        gain = (bad - good) / len(data)
        worst = ((bad - good) / np.maximum([len(b) for b in blocks], 256)).min()
        return (float(gain.sum()), float(worst), float(np.minimum(good, bad).sum() / len(data)), 1.0)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is good."""
        return logistic(np.array([self.features(t) for t in texts]).reshape(-1, 4) * SCALE, self.weights)


SCALE = np.array([20.0, 20.0, 4.0, 1.0])


def fit(bad: list[str], good: list[str], dictionary_bytes: int = 65_536) -> QualityModel:
    """Train both dictionaries on two thirds of the samples and calibrate on the rest.

    Without samples of both classes, every text gets the share of good samples.
    """
    prior = np.array([0, 0, 0, np.log((len(good) + 0.01) / (len(bad) + 0.01)) if good or bad else 0.0])
    parts = [[t for i, t in enumerate(x) if i % 3] for x in (bad, good)]
    try:
        model = QualityModel(*(_dictionary(x, dictionary_bytes) for x in parts), prior)
    except zstd.ZstdError:  # too little text to train on
        return QualityModel(b"", b"", prior)
    rest = [[t for i, t in enumerate(x) if not i % 3] for x in (bad, good)]
    x = np.array([model.features(t) for t in rest[0] + rest[1]]) * SCALE
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    model.weights = fit_logistic(x[:, :-1], y, ridge=0.1)
    return model


def _dictionary(texts: list[str], size: int) -> bytes:
    samples = [b[i:i + BLOCK] for b in (t.encode() for t in texts) for i in range(0, len(b), 2 * BLOCK)]
    return zstd.train_dictionary(size, samples, level=3).as_bytes()


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit a model on at most ``per_class`` labelled texts of either class."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    return fit(sample[0], sample[1])


def score(docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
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
