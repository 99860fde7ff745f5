"""From raw documents to a training mix: five stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.llm.common import read_table, stored
from panelforge.llm.decontaminate import clean_documents
from panelforge.llm.lines import documents_without_repeated_lines
from panelforge.llm.mixing import mixed_documents
from panelforge.llm.quality import good_documents
from panelforge.llm.simhash import one_of_each_group

STAGES = [
    ("quality", good_documents),
    ("line dedup", documents_without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
