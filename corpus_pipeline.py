"""Clean a document corpus and mix its sources, step by step.

Each stage takes the session, the documents that its predecessor kept and the folder with the
other tables. Its result is written as Parquet before the next stage reads it, so a failed run can
go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.decontamination import benchmark, drop_contaminated
from logweave.llm.exact_duplicates import drop_exact_duplicates
from logweave.llm.near_duplicates import drop_near_duplicates
from logweave.llm.source_mixing import mixed_documents
from logweave.llm.tables import documents, labels, stored
from logweave.llm.toxicity import drop_toxic, toxic_marks, train_toxicity

# Documents are near copies from this similarity of their shingles on. At 80 percent, 12.8 of 64 signature
# symbols differ on average, with a deviation of 3.2.
NEAR_PERCENT = 80
NEAR_DISTANCE = 27


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress like toxic text."""
    return drop_toxic(docs, train_toxicity(docs, toxic_marks(labels(spark, sf_dir))))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, NEAR_PERCENT, NEAR_DISTANCE)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order the documents so that sources reach their weights."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_duplicates", remove_exact_duplicates),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_items", remove_benchmark_items),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table after all stages."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
