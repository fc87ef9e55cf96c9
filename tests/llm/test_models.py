"""Classifiers, rules and languages on texts invented for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffmart.llm import importance, language, quality, toxicity
from staffmart.llm.compression import held_out

SCHEMA = "doc_id bigint, text string, score string"  # a column that clashes with a result


def sentence(rng, syllables, n=60):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rng():
    return random.Random(5)


def test_toxic_wording_is_found_in_unseen_texts(rng):
    plain = [sentence(rng, ["an", "er", "th", "in", "ou", "st"]) for _ in range(300)]
    # "grumblefitz" and "snorkwad" are made up to stand for insults
    toxic = [sentence(rng, ["an", "er", "th", "in", "ou", "st"], 30) + f" {rng.choice(['grumblefitz', 'snorkwad'])} "
             + sentence(rng, ["an", "er", "th", "in", "ou", "st"], 30) for _ in range(150)]
    model = toxicity.fit(plain[:200], toxic[:100])
    assert (model.score(toxic[100:]) >= 0.5).mean() > 0.9
    assert (model.score([*plain[200:], "", None]) >= 0.5).mean() < 0.03


def test_toxicity_without_samples_gives_a_score(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, None), (2, None, None)], SCHEMA)
    scored = toxicity.score(docs, toxicity.fit([], [])).collect()
    assert len(scored) == 3 and all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.without_toxic(docs, toxicity.fit([], [])).columns == docs.columns
    assert toxicity.score(docs.limit(0), toxicity.fit([], [])).count() == 0


def test_quality_tells_symbols_from_prose(rng):
    good = [sentence(rng, ["an", "er", "th", "in"], 200) for _ in range(240)]
    bad = ["".join(c + rng.choice("*#|$") for c in sentence(rng, ["an", "er", "th", "in"], 100)) for _ in range(240)]
    model = quality.fit(bad[:160], good[:160])
    assert (model.score(good[160:]) >= 0.7).all() and (model.score(bad[160:]) < 0.7).all()
    assert np.isfinite(model.score(["", None])).all()


def test_language_of_unseen_texts(spark, rng):
    kinds = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ung", "ber", "ich"]}
    rows = [(i, sentence(rng, kinds[k], 20), k) for i, k in enumerate(["xa", "xb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "", None), (902, "12 34 !", "xb")],
                                 "doc_id bigint, text string, lang string")
    model = language.train(docs, ~held_out("doc_id", 5, 0))
    found = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert language.predict(docs, language.fit({})).where("lang_pred != 'und'").count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_rule_counts_equal_a_plain_count(rng):
    texts = ["", "a", "a b", "a b c a b c", "x\n x\nx\n\n\t\n\t", "é# b  漢字\rz",
             *("\n".join(rng.choices(["a b", "b a c", "c", " "], k=rng.randint(1, 30))) for _ in range(200))]
    counts, _ = importance.judge(pa.array(texts), np.zeros(importance.BUCKETS))
    assert [list(map(int, row)) for row in zip(*(counts[c] for c in importance.COUNTS), strict=True)] \
        == [plain_counts(t) for t in texts]


def test_trusted_wording_scores_higher(spark, rng):
    rows = [(i, sentence(rng, ["an", "er"] if i % 2 else ["zo", "qu"], 80), None) for i in range(80)]
    docs = spark.createDataFrame([*rows, (99, None, "x")], SCHEMA)
    ratio = importance.train(docs, docs.where(F.col("doc_id") % 4 == 1), 50)
    means = {r["doc_id"]: r["log_ratio"] for r in importance.score(docs, ratio).collect()}
    assert min(means[i] for i in range(1, 80, 2)) > max(means[i] for i in range(0, 80, 2))
    assert means[99] == 0


def test_more_than_64_languages_are_told_apart():
    rng = random.Random(13)
    samples = {}
    for i in range(130):  # made-up languages with words of their own
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)]
        samples[f"l{i:03}"] = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    model = language.fit({name: texts[:3] for name, texts in samples.items()})
    found, _ = model.predict(pa.array([texts[3] for texts in samples.values()]))
    assert found == list(samples)
