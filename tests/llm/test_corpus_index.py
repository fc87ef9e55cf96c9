"""Repeated passages, collocations and whitening against plain versions, on rows made up for the test."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from staffmart.llm import collocations, passages, queries, whitening

DOCS = "doc_id bigint, text string, lang string, n_words string"


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def without_repeats(rows, window=13):
    first = {}
    for key, text in rows:
        w = words(text)
        for i in range(len(w) - window + 1):
            run = tuple(w[i:i + window])
            first[run] = min(first.get(run, math.inf), -math.inf if key is None else key)
    out = []
    for key, text in rows:
        w = words(text)
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < (-math.inf if key is None else key):
                keep[i:i + window] = [False] * window
        out.append((key, len(w), len(w) - sum(keep), " ".join(itertools.compress(w, keep))))
    return sorted(out, key=str)


def mixed_texts():
    rng = random.Random(5)
    vocabulary = [f"wörd{i}" for i in range(60)]
    shared = [rng.choices(vocabulary, k=n) for n in (12, 13, 14, 40, 90)]
    texts = [None, "", " \n\t ", "one", " ".join(shared[1]), "  \n".join(shared[1]), "a " * 500, "a " * 40]
    for _ in range(60):
        parts = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(3)]
        texts.append(" ".join(parts[0] + rng.choice(shared) + parts[1] + rng.choice(shared)[rng.randrange(8):] + parts[2]))
    return texts + [texts[-1]] * 5 + [" ".join(rng.choices(vocabulary, k=4000))] * 2


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 23])
def test_passages_equal_a_plain_search(spark, block_bytes):
    texts = mixed_texts()
    ids = random.Random(1).sample(range(-50, 500), len(texts))
    rows = [*zip(ids, texts), (None, texts[-1]), (None, texts[20]), (ids[9], texts[30]), (ids[30], texts[30])]
    docs = spark.createDataFrame([(i, t, "x", "clash") for i, t in rows], DOCS)
    found = passages.drop_repeated_passages(docs, block_bytes=block_bytes).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found), key=str) == without_repeats(rows)

    sources = {}
    for key, text in rows:
        sources.setdefault(key, []).append(words(text))
    for r in found:
        for f in r.factors:
            assert f.words >= 13
            here = {tuple(w[f.start:f.start + f.words]) for w in sources[r.doc_id]}
            key = None if f.source_id == -(1 << 63) else f.source_id
            assert here & {tuple(w[f.source_start:f.source_start + f.words]) for w in sources[key]}


def test_passages_of_an_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def plain_collocations(rows, min_count, top):
    counts, totals = {}, Counter()
    capitals = {c: c + 32 for c in range(65, 91)}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(capitals)):
            w = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(w)
            counts.setdefault(lang, Counter()).update(
                tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        kept = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in frequent.items():
            for i, j in itertools.combinations(range(len(p) + 1), 2):
                if 2 <= j - i < len(p):
                    around[p[i:j]] = max(around[p[i:j]], a)
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block_bytes", "top"), [(1_500, 2000), (1 << 23, 9)])
def test_collocations_equal_a_plain_count(spark, block_bytes, top):
    rng = random.Random(2)
    vocabulary = ["New", "new", "york", "Ünder", "the", "of", "city", "x1", "a"]
    rows = [(None, "en"), ("", "en"), (" . ,\n", "de"), ("new york", None), ("new york city " * 400, "en"), ("The" * 9000, "en")]
    for _ in range(150):
        text = "".join(w + rng.choice([" ", " ", " \t", " ", ", ", ".", "\n"]) for w in rng.choices(vocabulary, k=40))
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    docs = spark.createDataFrame([(i, *row, "clash") for i, row in enumerate(rows + rows[-9:])], DOCS)
    found = collocations.collocations(collocations.frequent_phrases(docs, block_bytes=block_bytes), top=top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows + rows[-9:], 30, top)


def test_collocations_without_frequent_phrases(spark):
    for rows in ([], [(1, None, None, "")], [(1, "some words", "en", ""), (None, "more", "en", "")]):
        phrases = collocations.frequent_phrases(spark.createDataFrame(rows, DOCS))
        assert collocations.collocations(phrases).count() == 0


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [1e3, 1, 1, 1, 1, 1e-2] + 1e4
    x[:, 4] = 7.0  # a direction without variance
    x[50:60] = x[49]
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, v array<double>, whitened string").repartition(5)
    good = whitening.rows_of_one_length(df, "v")
    model = whitening.fit(good, "v")
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert model.n == 300 and np.allclose(model.variances, values, rtol=1e-6)
    assert np.allclose(np.abs(np.sum(model.components * directions, axis=0)), 1)
    assert whitening.identity_error(good, "v", model) < 1e-6
    white = np.array([r.whitened for r in whitening.whiten(good, "v", model).orderBy("vec_id").collect()])
    assert white.shape == (300, 5)
    assert np.allclose(np.abs(white[:, 0]), np.abs(centred @ directions[:, 0] / np.sqrt(values[0])), atol=1e-6)


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id bigint, v array<double>")
    assert whitening.fit(df, "v") is None
    assert whitening.fit(df.limit(0), "v") is None


def test_queries_return_one_row_for_each_document_or_component(spark, tmp_path):
    texts = mixed_texts()
    spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
             for r in queries.documents_without_repeated_passages(spark, str(tmp_path)).collect()}
    assert found == {i: (n, removed, hashlib.sha256(kept.encode()).hexdigest())
                     for i, n, removed, kept in without_repeats(list(enumerate(texts)))}
    assert queries.language_collocations(spark, str(tmp_path)).columns == [
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"]

    vectors = np.random.default_rng(1).normal(size=(40, 10)).astype(np.float32)
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(99, None)],
                          "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    steps = [[math.floor(1024 * float(c)) + 100_000 for c in v] for v in vectors]
    totals = [sum(c) for c in zip(*steps, strict=True)]
    assert len(rows) == 40 * 8 and {r.component for r in rows} == set(range(1, 9))
    assert all(r.deviation == sum((40 * x - t) ** 2 for x, t in zip(steps[r.vec_id], totals, strict=True))
               and r.n == 40 and r.identity_error < 1e-9 for r in rows)
