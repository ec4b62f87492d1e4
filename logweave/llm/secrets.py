"""Secrets in texts, told apart by who else has them.

Passwords in assignments, cloud access keys and long hexadecimal strings are found by their
format, as are mixed strings of letters and digits that look random. Each value's hash is then
counted over the whole corpus by distinct repositories and owners. A value that many owners share,
or that is in many repositories, is a copied example; any other that a single owner has is likely
to be live. Random-looking strings only count as secrets if they are likely to be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.spans import listing, matches, placed, with_overlap
from logweave.llm.tables import documents, stored

KINDS = ("assign", "access", "hex")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# An access key of fewer than 20 characters or a hexadecimal string of fewer than 24 does not count.
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "[0-9a-f]{24,}+"
# Twenty or more characters of one word with both cases and at least two digits.
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])(?=(?:[A-Za-z+/_-]*+[0-9]){2})[A-Za-z0-9+/_-]{20,}+"

# A value that at least so many owners have is an example, and so is one in so many repositories: an
# owner may use a live secret in a few of them.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10


def _patterns(text: Column) -> dict[str, tuple[str, Column]]:
    return {
        "assign": (ASSIGN, F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))),
        "access": (ACCESS, F.contains(text, F.lit("AKIA"))),
        "hex": (HEX, F.regexp_like(text, F.lit(HEX))),
        "random": (RANDOM, F.regexp_like(text, F.lit("[A-Za-z0-9+/_-]{20}"))),
    }


def secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Secrets in every text, one row per row of ``docs``.

    ``owner`` and ``repository`` name the columns that say where a text is from. Returns
    ``doc_id``, the number of spans found by format (``n_assign``, ``n_access``, ``n_hex``), the
    SHA-256 of their listing (``base_sha256``), the listing of all spans (``spans``:
    ``kind:start:end`` by start and kind), and how many of them are owner-specific (``n_live``)
    or widely copied (``n_example``); the rest have two owners and are in few repositories.

    Null and empty texts have none. A null owner or repository counts as one of its own name.
    Rows are searched one by one, so repeated ids keep their own results.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
    )
    found = rows.select("row", "doc_id", "owner", "repository", matches(F.col("text"), _patterns(F.col("text"))).alias("matches"))
    found = stored(found, "secrets")
    assigned = F.regexp_extract("value", ASSIGN, 1)
    items = placed(found, "owner", "repository").where((F.col("kind") != "assign") | (F.length(assigned) >= 6))
    items = with_overlap(items, F.col("kind") != "random").where("known or inside is null")
    secret = F.when(F.col("kind") == "assign", assigned).otherwise(F.col("value"))
    spans = stored(
        items.select(
            "row", "owner", "repository", "known", F.sha2(secret, 256).alias("hash"), F.struct("rank", "start", "end", "kind").alias("span")
        ),
        "placed",
    )
    owners = (
        spans.select("hash", "owner", "repository").distinct()
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    example = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    verdicts = owners.select("hash", example.alias("example"), ((F.col("owners") == 1) & ~example).alias("live"))
    judged = spans.join(verdicts, "hash").where("known or live")
    by_row = judged.groupBy("row").agg(
        F.collect_list(F.when(F.col("known"), F.col("span"))).alias("base"), F.collect_list("span").alias("all"),
        *[F.count_if(F.col("span.kind") == kind).alias(f"n_{kind}") for kind in KINDS],
        F.count_if("live").alias("n_live"), F.count_if("example").alias("n_example"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return found.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", *[count(f"n_{kind}") for kind in KINDS], F.sha2(listing(F.col("base"), by_start=True), 256).alias("base_sha256"),
        listing(F.col("all"), by_start=True).alias("spans"), count("n_live"), count("n_example"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table; each source is an owner and each document a repository."""
    return secrets(documents(spark, folder))
