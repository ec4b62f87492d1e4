"""Classifiers separate held-out texts; every text, also the insults, is made up for the test."""

import random

import numpy as np
import pyarrow as pa

from logweave.llm.quality import quality_scores, score_quality, text_statistics, train_quality
from logweave.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

DOCS = "doc_id long, text string, score string"
MARKS = "doc_id long, label int"


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else "".join(rng.choices(["ba", "lo", "mi", "ter", "un"], k=3)) for _ in range(n))


def toxic_rows(rng, n):
    rows = []
    for i in range(n):
        words = prose(rng, rng.randint(5, 200)).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zgrfool", "zgrlout", "Xyoaf,"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_toxicity_on_held_out_texts(spark):
    rows = toxic_rows(random.Random(1), 900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, None), (-1, "", "")], DOCS)
    marks = spark.createDataFrame([(i, label) for i, _, label in rows if i < 600] + [(5, None)], MARKS)
    model = train_toxicity(docs, marks)
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = [(score[i] >= 0.3) == bool(label) for i, _, label in rows[600:]]
    assert np.mean(right) > 0.97 and score[-1] < 0.3 and score[None] < 0.3
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(s < 0.3 for s in score.values())


def test_untrained_models_score_every_text_alike(spark):
    docs, none = spark.createDataFrame([(1, "a b", ""), (2, "", "")], DOCS), spark.createDataFrame([], MARKS)
    assert len({r.score for r in score_toxicity(docs, train_toxicity(docs, none)).collect()}) == 1
    assert score_quality(docs, train_quality(docs, none)).count() == 2
    assert score_quality(docs.limit(0), train_quality(docs, none)).count() == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    spoil = [lambda t: t.upper() + "!!", lambda t: " ".join(w + rng.choice(["###", "$$$"]) for w in t.split()), lambda t: " ".join([t.split()[0]] * 60)]
    texts = [prose(rng, rng.randint(20, 300)) for _ in range(600)]
    rows = [(i, rng.choice(spoil)(t) if i % 4 == 0 else t, int(i % 4 != 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "") for i, t, _ in rows], DOCS)
    model = train_quality(docs, spark.createDataFrame([(i, label) for i, _, label in rows if i < 400], MARKS))
    found = quality_scores(pa.array([t for _, t, _ in rows[400:]]), model) >= 0.5
    assert np.mean(found == np.array([bool(label) for *_, label in rows[400:]])) > 0.97


def test_statistics_of_odd_texts_are_finite():
    assert np.isfinite(text_statistics(pa.array([None, "", " ", "a", "é" * 9999, "a " * 300_000]))).all()
