"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on what the one before
it kept. Results between stages are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import corpus_job, documents, stored
from tessera.llm.fingerprints import keep_one_of_each
from tessera.llm.language import keep_identified
from tessera.llm.packing import pack
from tessera.llm.quality_rules import keep_good

STAGES = [
    ("quality rules", keep_good),
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


@corpus_job
def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result is the last one's."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
