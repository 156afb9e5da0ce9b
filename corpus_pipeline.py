"""The corpus pipeline: from raw documents to sharded training data.

Each stage reads what the one before it has written and keeps the columns of documents; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.stages import store
from riskflow.llm.decontamination import drop_contaminated
from riskflow.llm.mixing import take_mix
from riskflow.llm.near_duplicates import drop_near_duplicates
from riskflow.llm.quality import drop_low_quality
from riskflow.llm.sharding import shard_documents
from riskflow.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources reach their target shares; a document taken twice has two rows."""
    return take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix to shards of near-equal bytes."""
    return shard_documents(docs)


STAGES = [("quality", classify_quality), ("near_duplicates", deduplicate), ("decontamination", decontaminate),
          ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``sf_dir``, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
