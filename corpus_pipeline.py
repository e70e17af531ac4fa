"""From raw documents to training tokens.

Each stage takes (spark, docs, folder of the tables) and returns the documents for the
next one, which reads them from a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.byte_pairs import with_tokens
from eventlens.llm.line_templates import drop_boilerplate
from eventlens.llm.mixing import repeat_to_targets
from eventlens.llm.near_dedup import drop_near_duplicates
from eventlens.llm.quality_rules import drop_low_quality
from eventlens.llm.staging import stage
from eventlens.tables import table_path

STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", repeat_to_targets),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
