"""Personal data: fixed formats, and identifiers that appear in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their format. They are
the seeds of a bootstrap: the word before an identifier together with the identifier's shape is a
lexical pattern ("card 9999999999999999"). Patterns and the tokens they match form a graph. A
pattern is as good as the tokens it matches, and a token is as good as its best trusted pattern;
a few rounds of scoring spread trust from the seeds. Trusted patterns
discover identifiers which the formats miss, such as a card number with a wrong digit. These
support further patterns in the next round, and pass their kind on to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.spans import listing, matches, placed, with_overlap
from logweave.llm.tables import documents, stored

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats never give back what they took, and a match can only begin where its first run
# does (or right after another match), so each text is read once even if it is one long run.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
DIGIT_GROUPS = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Words with a digit or an at sign may be identifiers.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
PUNCTUATION = ".,;:!?\"'()[]{}<>"

TRUST = 0.8
# A pattern needs so many distinct seeds or discovered identifiers.
LEAST_SUPPORT = 5
ROUNDS = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _patterns(text: Column) -> dict[str, tuple[str, Column]]:
    numbers = F.regexp_like(text, F.lit("[0-9]"))
    return {
        "email": (EMAIL, F.contains(text, F.lit("@"))),
        "ip": (IP, numbers),
        "card": (DIGIT_GROUPS, numbers),
        "phone": (PHONE, F.contains(text, F.lit("+"))),
        "word": (IDENTIFIER, F.regexp_like(text, F.lit("[0-9@]"))),
    }


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match has what its format asks for besides the pattern."""
    small = lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    digits = _digits(value)
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), small))
        .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _with_patterns(items: DataFrame) -> DataFrame:
    """Strip words of punctuation and add their lexical ``pattern``: the word before and the word's shape."""
    core = F.ltrim("value", F.lit(PUNCTUATION))
    start = F.col("start") + F.length("value") - F.length(core)
    stripped = F.rtrim(core, F.lit(PUNCTUATION))
    word = F.lower(F.regexp_extract(F.rtrim("before"), r"([^\x20\x09-\x0D]++)$", 1))
    shape = F.regexp_replace(F.regexp_replace(stripped, r"\p{L}+", "a"), "[0-9]", "9")
    is_word = F.col("kind") == "word"
    return items.select(
        "row", "rank", "kind", F.when(is_word, start).otherwise(F.col("start")).alias("start"),
        F.when(is_word, start + F.length(stripped)).otherwise(F.col("end")).alias("end"),
        F.when(is_word, stripped).alias("value"), F.when(is_word, F.concat_ws(" ", word, shape)).alias("pattern"),
    )


def trusted_patterns(candidates: DataFrame) -> DataFrame:
    """Score patterns over the graph of patterns and tokens; return the trusted ones with their ``kind``.

    ``candidates`` has ``pattern``, ``value``, ``kind`` (null unless the token is a seed) and
    ``whole`` (whether the token holds all of the seed, not a piece of a spaced number). Only patterns of whole identifiers pass trust on: pieces of spaced numbers are too short to tell
    an identifier from a year or a page number elsewhere.
    """
    edges = stored(
        candidates.groupBy("pattern", "value").agg(F.max("kind").alias("kind"), F.max("whole").alias("whole")), "pattern-edges"
    )
    trusted = None
    for _ in range(ROUNDS):
        scored = edges.withColumn("score", F.col("kind").isNotNull().cast("double"))
        if trusted is not None:
            passed = edges.select("pattern", "value").join(trusted.where("whole"), "pattern")
            best = passed.groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("best"))
            scored = scored.join(best, "value", "left").select(
                "pattern", F.coalesce("kind", "best.kind").alias("kind"),
                F.coalesce("whole", F.col("best").isNotNull()).alias("whole"),
                F.greatest("score", F.coalesce("best.trust", F.lit(0.0))).alias("score"),
            )
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("kind").alias("support"),
            F.mode("kind", True).alias("kind"), F.mode(F.when(F.col("kind").isNotNull(), F.col("whole")), True).alias("whole"),
        )
        trusted = stored(patterns.where((F.col("trust") >= TRUST) & (F.col("support") >= LEAST_SUPPORT)), "patterns")
    return trusted.select("pattern", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text, one row per row of ``docs``.

    Returns ``doc_id``, the number of spans found by format (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), the SHA-256 of their listing (``base_sha256``), the listing of all spans
    (``spans``: ``kind:start:end`` by kind and start) and ``n_discovered``, the spans found by
    context alone. Null and empty texts have none. Rows are searched one by one, so repeated ids
    and rows without an id keep their own results.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    found = stored(rows.select("row", "doc_id", matches(F.col("text"), _patterns(F.col("text"))).alias("matches")), "personal-data")
    valid = placed(found).where(_valid(F.col("kind"), F.col("value")))
    items = stored(with_overlap(_with_patterns(valid), F.col("kind") != "word"), "placed")

    candidates = items.where("not known").select(
        "row", "start", "end", "value", "pattern", "inside.kind",
        ((F.col("inside.start") >= F.col("start")) & (F.col("inside.end") <= F.col("end"))).alias("whole"),
    )
    unseen = candidates.where("kind is null").drop("kind", "whole").join(trusted_patterns(candidates), "pattern")
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")) - 1
    span = F.struct("rank", "start", "end", "kind")
    base = items.where("known").select("row", span.alias("span"), "known")
    more = unseen.withColumn("rank", rank.cast("int")).select("row", span.alias("span"), F.lit(False).alias("known"))
    spans = base.union(more).groupBy("row").agg(
        F.collect_list(F.when(F.col("known"), F.col("span"))).alias("base"), F.collect_list("span").alias("all"),
        *[F.count_if(F.col("known") & (F.col("span.kind") == kind)).alias(f"n_{kind}") for kind in KINDS],
        F.count_if(~F.col("known")).alias("n_discovered"),
    )
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in (*[f"n_{kind}" for kind in KINDS], "n_discovered")]
    return found.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", *counts[:-1], F.sha2(listing(F.col("base")), 256).alias("base_sha256"),
        listing(F.col("all")).alias("spans"), counts[-1],
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return personal_data(documents(spark, folder))
