"""Locality-sensitive fingerprints of whole texts.

The bytes of a text are read through a sliding window; triplets of bytes in it
are hashed into buckets and counted.  The fingerprint says, for each bucket, in
which quartile its count lies, and it has the length of the text on a
logarithmic scale.  Texts that share most of their content differ in few
quartiles, whatever was moved, inserted or removed.

Null counts as the empty text, whose fingerprint has all buckets in the lowest
quartile.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np

from staffmart.llm.textbytes import Texts

BUCKETS = 512
#: Places of the three bytes within the window, one row for each triplet.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
WINDOW = 4
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_WORST = 3  # of one bucket


def digests(texts: Texts) -> np.ndarray:
    """One row of bytes for each text: the length class, then four buckets a byte."""
    n, size = len(texts), len(texts.data)
    counts = np.zeros(n * BUCKETS, dtype=np.int64)
    data = texts.data.astype(np.uint32)
    owner = np.repeat(np.arange(n, dtype=np.int64) * BUCKETS, np.diff(texts.offsets))
    last = max(0, size - WINDOW + 1)
    whole = owner[:last] == owner[WINDOW - 1:] if last else np.zeros(0, dtype=bool)
    products = [data * f for f in _FACTORS]
    for salt, places in enumerate(TRIPLETS):
        h = np.full(last, salt * 0x27D4EB2F, dtype=np.uint32)
        for product, place in zip(products, places, strict=True):
            h = h + product[place:place + last]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        counts += np.bincount((owner[:last] + (h >> np.uint32(23)))[whole], minlength=len(counts))
    counts = counts.reshape(n, BUCKETS)
    ranked = np.sort(counts, axis=1)
    quartiles = np.zeros((n, BUCKETS), dtype=np.uint8)
    for part in (1, 2, 3):
        quartiles += counts > ranked[:, part * BUCKETS // 4 - 1, None]
    packed = quartiles.reshape(n, -1, 4) << np.array([6, 4, 2, 0], dtype=np.uint8)
    length = np.round(8 * np.log2(1 + np.diff(texts.offsets))).astype(np.uint8)
    return np.column_stack([length, packed.sum(axis=2, dtype=np.uint8)])


def to_hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows]


def from_hex(fingerprints: list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(len(fingerprints), -1)


_DIFFERENCE = np.array([[sum(abs((a >> s & 3) - (b >> s & 3)) for s in (0, 2, 4, 6)) for b in range(256)]
                        for a in range(256)], dtype=np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal fingerprints, 0 for those as different as unrelated ones or more.

    Two buckets of unrelated texts lie 1.25 quartiles apart on average; lengths
    count once they differ by more than a half.
    """
    body = _DIFFERENCE[a[:, 1:], b[:, 1:]].sum(axis=1) / (1.25 * BUCKETS)
    length = np.maximum(0, np.abs(a[:, 0].astype(int) - b[:, 0]) - 5) / 64
    return np.clip(1 - body - length, 0, 1)
