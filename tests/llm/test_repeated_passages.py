"""Removed words equal those of counting every window."""

import random
import re
from collections import Counter

import pytest

from logweave.llm.repeated_passages import WINDOW, remove_repeated_passages


def brute_force(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i : i + WINDOW]) for w in words for i in range(len(w) - WINDOW + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - WINDOW + 1) if count[tuple(w[i : i + WINDOW])] > 1 for j in range(i, i + WINDOW)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("shard_words", [200_000, 2_000, 100])
def test_equals_counting_windows(spark, shard_words):
    rng = random.Random(2)
    some = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    passages = [some(n) for n in (34, 35, 36, 50, 90, 200)]
    texts = []
    for _ in range(60):
        parts = [some(rng.randint(0, 60)) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [None, "", "  ", texts[0], texts[0], "same " * 3000, "same " * 35, "é " * 36, " ".join(f"w{i}" for i in range(9000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, shard_words).collect()}
    for i, want in enumerate(brute_force(texts)):
        assert got[i] == want, i


def test_odd_tables(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, "a b", 1)], "doc_id long, text string, key int")
    rows = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert rows == [(0, 2, 0), (1, 40, 40), (1, 40, 40)]
