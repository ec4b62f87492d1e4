"""Spelling variants equal those of comparing every pair of words."""

import io
import random
import re
import zlib
from collections import Counter
from contextlib import redirect_stdout

from logweave.llm import spelling_variants as module
from logweave.llm.spelling_variants import near_words, spelling_variants, vocabulary, with_slips


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_apart(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        rows[word] = (form, n, len(near), counts[form] if form else None)
    out = set()
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.add((word, form, root, *rest))
    return out


def found(df):
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(8)
    # Made-up words over few letters, so that many are near each other or anagrams.
    words = {"".join(rng.choices("abcdeé", k=rng.randint(5, 8))) for _ in range(700)}
    counts = {w: rng.choice([3, 3, 4, 7, 15, 40, 90]) for w in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = brute_force(counts)
    assert found(spelling_variants(rows)) == want
    assert any(root not in (word, form) for word, form, root, *_ in want)


def test_texts_are_split_into_letters(spark):
    texts = ["Straße STRASSE naïve naïve, naïve", None, "", "a b c", "x" * 30000, "ÀÉabc àéabc don't-stop stop9stop"] * 3
    texts += [" ".join(f"letters{'abcdefgh'[i % 8]}" for i in range(4000))]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)):
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    got = {r.word: r.n for r in vocabulary(with_slips(docs)).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    docs = spark.createDataFrame([(None, None), (1, "one two")], "doc_id long, text string")
    words = vocabulary(with_slips(docs))
    assert near_words(words).count() == 0
    assert found(spelling_variants(words)) == set()


def test_tables_of_words_are_not_sent_to_every_task(spark, monkeypatch):
    plans = io.StringIO()

    def explained(df, name, stored=module.stored):
        with redirect_stdout(plans):
            df.explain()
        return stored(df, name)

    monkeypatch.setattr(module, "stored", explained)
    words = spark.createDataFrame([("letter", 9), ("leter", 3), ("letters", 30)], "word string, n long")
    found = spelling_variants(words)
    with redirect_stdout(plans):
        found.explain()
    assert "SortMergeJoin" in plans.getvalue() and "Broadcast" not in plans.getvalue()
