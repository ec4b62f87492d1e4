"""Near-duplicate groups equal those of comparing every pair of full shingle sets."""

import random
import re

import numpy as np

from corpus_pipeline import NEAR_DISTANCE, remove_near_duplicates
from logweave.llm.near_duplicates import (
    INDEX_SCHEMA, MAX_DISTANCE, SYMBOLS, chunk_keys, drop_near_duplicates, index_rows, near_duplicate_links, near_duplicates,
)
from logweave.llm.tables import map_batches

SCHEMA = "doc_id long, text string"


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_families(seed):
    """Made-up families of one text with few to many changed words, and texts of their own."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    texts = []
    for _ in range(8):
        base = [word() for _ in range(rng.randint(20, 200))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rng.shuffle(texts)
    return texts


def test_groups_equal_brute_force(spark):
    texts = edited_families(3)
    texts += [None, "", " \t ", "one", "One", "two words", "two  WORDS", "É a b c d", "é a b c d", texts[0], texts[0].upper()]
    texts.append(" ".join(["same"] * 5000))
    rows = list(enumerate(texts, start=-3))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_the_corpus_keeps_no_copies_from_80_percent_on(spark):
    rows = list(enumerate(edited_families(6)))
    groups, closer = brute_force(rows, 80), brute_force(rows)
    want = {i for i, (_, group) in groups.items() if i == group}
    assert len(want) < sum(i == group for i, (_, group) in closer.items())
    kept = remove_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == want


def test_pairs_grow_with_the_size_of_a_family(spark):
    # Made-up copies of one text; most have so many changed words that they are near no other copy.
    rng = random.Random(2)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for _ in range(300):
        copy = list(base)
        for place in rng.sample(range(150), rng.randint(1, 9)):
            copy[place] = f"new{rng.randint(0, 40)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    index = map_batches(docs, index_rows(NEAR_DISTANCE), INDEX_SCHEMA)
    assert near_duplicate_links(docs, index, 80, NEAR_DISTANCE).distinct().count() < 3 * len(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 80, NEAR_DISTANCE).collect()}
    assert got == brute_force(list(enumerate(texts)), 80)


def test_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c d e f", 7), (1, "a b c d e f", 7), (None, "a b c d e f", 8), (2, "A b c d e f", 9), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, 8), (1, 7), (1, 7), (3, None)]


def test_close_signatures_share_a_key():
    rng = np.random.default_rng(5)
    for distance in [MAX_DISTANCE, NEAR_DISTANCE] * 200:
        a = rng.integers(0, 1 << 16, SYMBOLS, dtype=np.uint64)
        b = a.copy()
        b[rng.choice(SYMBOLS, distance, replace=False)] ^= np.uint64(1)
        keys = chunk_keys(np.array([a, b]), distance)
        assert set(keys[0]) & set(keys[1])
