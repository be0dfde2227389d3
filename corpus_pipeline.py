"""From raw documents to sharded training text, one stage after another.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame,
which is written as Parquet and read again for the next stage. All stages keep
the columns of ``documents``; the last adds the shard and the place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.llm.decontamination import remove_contaminated
from logtide.llm.line_quality import clean_documents
from logtide.llm.mixing import mix_documents
from logtide.llm.set_join import keep_one_of_each_group
from logtide.llm.sharding import assign_shards
from logtide.session import materialize
from logtide.sources.tables import read_table


def quality_rules(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    return clean_documents(docs)


def near_duplicates(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mixing(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    return mix_documents(docs)


def sharding(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    return assign_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
