"""Spelling variants: words that differ by one letter, grouped under the most usual spelling.

Comparing all words with each other is avoided by PartEnum signatures. A word's letters, with
their number, are seen as a binary vector. One inserted, deleted or replaced letter changes at most
two of its places. The letters of the alphabet are dealt into ``PARTS`` parts, so for some two
parts the letters outside them are equal in both words. Every word gets one signature for each two
parts left out. An edit also leaves the first or the last half of a word as it is, so signatures
carry one of the halves. Words that share a signature are compared letter by letter.

All tables here grow with the vocabulary, so they are joined by sorting and never sent whole to every
task: a few compressed megabytes of words take many times that in the driver's memory.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import documents, stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = 4
LEAST_LETTERS = 5
LEAST_COUNT = 3
# Shorter runs of letters can't become words.
RUNS = f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}"
# One in so many words of a document loses a letter, chosen by the word's checksum.
SLIP = 97


def lowered(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def with_slips(docs: DataFrame) -> DataFrame:
    """Every ``word`` of the texts from five letters on; a few have lost a letter, as in hasty typing.

    Whether a word loses a letter, and which, follows from the CRC-32 of its document's id and the
    word. Null and empty texts have no words.
    """
    runs = docs.select(F.col("doc_id").cast("string").alias("id"), F.explode(F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))).alias("run"))
    words = runs.select(lowered(F.col("run")).alias("run"), F.coalesce("id", F.lit("")).alias("id"))
    checked = words.select("run", F.crc32(F.concat_ws(":", "id", "run").cast("binary")).alias("h"))
    place = (F.col("h") % F.length("run")).cast("int")
    slipped = F.concat(F.left("run", place), F.substring(F.col("run"), place + 2, F.length("run")))
    return checked.select(F.when(F.col("h") % SLIP == 0, slipped).otherwise(F.col("run")).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """How often each ``word`` occurs (``n``), without short and rare ones."""
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    # Before the count, a condition on the word would work out every word twice.
    return stored(counts, "vocabulary").where(F.length("word") >= LEAST_LETTERS)


def _parts(words: DataFrame) -> list[str]:
    """Deal the letters that occur into parts of about equal use."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    ranked = [r.letter for r in letters.orderBy(F.desc("count"), "letter").collect()]
    return ["".join(ranked[i::PARTS]) for i in range(PARTS)]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of words that differ by one letter, with their counts ``a_n`` and ``b_n``.

    ``words`` has distinct words (``word``, ``n``) of three letters or more.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    keys = []
    for two in combinations(_parts(words), 2):
        rest = F.translate(letters, "".join(two), "")
        # Words of n and of n + 1 letters meet as words of up to n + 1 letters.
        for longest in (F.length("word"), F.length("word") + 1):
            half = F.floor((longest - 1) / 2).cast("int")
            for side, part in (("first", F.left("word", half)), ("last", F.right("word", half))):
                keys.append(F.xxhash64(F.lit("".join(two)), F.lit(side), longest, part, rest))
    signed = words.select("word", "n", F.explode(F.array_distinct(F.array(*keys))).alias("key"))
    a = signed.select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = signed.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    one_apart = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b.hint("merge"), (a.key == b.key) & one_apart).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each word to the last; each pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = after.select("word", "root")
        if after.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group words (``word``, ``n``) that are misspelt or rarer variants of others.

    A word's ``form`` is the most frequent word that differs from it by one letter, if that occurs at
    least twice as often; among equally frequent ones, the first by code points. Returns one row per
    word: ``word``, ``form``, ``root`` (the last word reached by following forms, or the word
    itself), ``n``, ``n_near`` (words that differ by one letter) and ``form_n``.
    """
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n"))
    best = F.min(F.struct((-F.col("b_n")).alias("rank"), F.col("b").alias("form")))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= 2 * F.col("n")
    found = stored(
        words.join(near.hint("merge"), "word", "left").select(
            "word", F.when(usual, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in the ``documents`` table, with typing slips added."""
    return spelling_variants(vocabulary(with_slips(documents(spark, folder))))
