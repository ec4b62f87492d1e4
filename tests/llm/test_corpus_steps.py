"""Exact duplicates, benchmark items and source mixing against plain Python on made-up rows."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from logweave.llm.decontamination import closest_stretch, contaminations, drop_contaminated, find_items, index_items
from logweave.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from logweave.llm.source_mixing import mix_sources, mixed_documents

DOCS = "doc_id long, text string, source string, kept string"


def test_exact_duplicates(spark):
    texts = ["same"] * 400 + ["twice", "twice", "Twice", "", None, "one", "é", "é"]
    rows = [(i, t, "s", "x") for i, t in enumerate(texts)] + [(407, "é", "s", "x"), (None, "same", "s", "x"), (None, "alone", "s", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    sizes = {hashlib.sha256(t.encode()).hexdigest(): (len(ids), max((i for i in ids if i is not None), default=None)) for t, ids in groups.items()}
    assert all(sizes[r.text_sha256] == (r.group_size, r.keep_id) for r in found)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(sizes.keys())
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter((sizes[hashlib.sha256(t.encode()).hexdigest()][1], t) for t in groups)
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def edit_distance(item, words):
    row = [0] * (len(words) + 1)
    for a in item:
        new = [row[0] + 1]
        for j, b in enumerate(words):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_closest_stretch():
    rng = np.random.default_rng(3)
    for _ in range(200):
        item, words = (rng.integers(0, 4, rng.integers(1, 9)).astype(np.uint64) for _ in range(2))
        edits, start, end = closest_stretch(item, words)
        assert edits == edit_distance(item, words) == edit_distance(item, words[start:end])


def test_benchmark_items_are_found_with_some_words_changed(spark):
    rng = random.Random(4)
    some = lambda n: ["".join(rng.choices("abcdefg", k=4)) for _ in range(n)]
    items = [some(rng.randint(10, 60)) for _ in range(40)]
    rows, planted = [], set()
    for i in range(400):
        words = some(rng.randint(0, 300))
        if i % 4 == 0:
            number = rng.randrange(len(items))
            copy = list(items[number])
            for _ in range(rng.randint(0, len(copy) // 10)):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = copy
            planted.add((i, number))
        rows.append((i, " ".join(words).upper(), "s", "x"))
    docs = spark.createDataFrame([*rows, (None, None, None, None), (-1, "", "", "")], DOCS)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(98, None), (99, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminations(docs, bench).collect()}
    assert found <= planted and len(found) >= 0.98 * len(planted)
    clean = drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == docs.count() - len({i for i, _ in found})
    assert contaminations(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("shortest, longest", [(10, 15), (40, 60), (150, 200), (350, 400)])
def test_long_items_are_found_among_many_short_ones(shortest, longest):
    rng = random.Random(shortest)
    some = lambda n: ["".join(rng.choices("abcdefg", k=5)) for _ in range(n)]
    items = [some(rng.randint(shortest, longest)) for _ in range(60)]
    texts = []
    for item in items:
        copy = list(item)
        for _ in range(len(item) // 5):
            place = rng.randrange(len(copy))
            copy[place : place + rng.randint(0, 1)] = some(1)
        texts.append(" ".join(some(20) + copy + some(20)))
    items += [some(rng.randint(10, 30)) for _ in range(600)]
    index = index_items(list(range(len(items))), [" ".join(x) for x in items])
    found = {(row, item) for row, item, *_ in find_items(pa.array(texts), index)}
    assert found <= {(i, i) for i in range(60)} and len(found) >= 54


def test_mix_reaches_its_entropy_within_the_repetition_limit(spark):
    rng = random.Random(5)
    sizes = {"large": 3000, "mid": 600, "small": 300, None: 300}
    rows = [(source, "w " * rng.randint(1, 20)) for source, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, t, s, "x") for i, (s, t) in enumerate(rows)] + [(-1, "", "mid", "x"), (-2, None, "mid", "x")], DOCS)
    words = [len(t.split()) for _, t in rows]

    def shares(mix):
        used = Counter()
        for r in mix:
            used[r.mix_source] += words[r.doc_id]
        return used, [n / sum(used.values()) for n in used.values()]

    mix = mix_sources(docs, evenness=0.9, most_repeats=10).collect()
    used, share = shares(mix)
    assert abs(sum(used.values()) - sum(words)) < 100
    assert abs(-sum(p * math.log(p) for p in share) - 0.9 * math.log(4)) < 0.01
    times = Counter(r.doc_id for r in mix)
    for source in ("large", "small"):
        counts = {times[i] for i, (s, _) in enumerate(rows) if s == source}
        assert max(counts) - min(counts) <= 1
    capped = mix_sources(docs, evenness=1.0, most_repeats=1.5).collect()
    assert max(n / sum(w for (s, _), w in zip(rows, words) if (s or "") == source) for source, n in shares(capped)[0].items()) < 1.51
    assert mixed_documents(docs).columns == [*docs.columns, "mix_pass", "mix_order"]
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_of_rows_that_share_ids(spark):
    rows = [(i % 2 or None, f"text number {i // 3}", "ab"[i % 2], "x") for i in range(22)] + [(7, "one more text", "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    mix, mixed = mix_sources(docs).collect(), mixed_documents(docs).collect()
    assert Counter((r.doc_id, r.mix_source, r.mix_pass) for r in mix) == Counter((r.doc_id, r.source, r.mix_pass) for r in mixed)
    assert abs(sum(len(r.text.split()) for r in mixed) - sum(len(t.split()) for _, t, *_ in rows)) <= 12
    assert Counter((r.doc_id, r.text) for r in mixed if r.mix_pass == 0) <= Counter((i, t) for i, t, *_ in rows)
