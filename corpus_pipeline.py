"""From raw documents to a training mix.

Each stage takes the documents that the one before kept, and is written as a table before the
next one reads it.  Run it with ``run(spark, folder)``, where ``folder`` holds
``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.llm.contamination import without_benchmark
from churnlake.llm.exact import without_copies
from churnlake.llm.mixing import mixed_documents
from churnlake.llm.near_duplicates import without_near_copies
from churnlake.llm.tables import read_documents, stored
from churnlake.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("benchmark_leaks", without_benchmark),
    ("source_mix", mixed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mix, with the number of words to take from each."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
