"""The corpus pipeline over small tables with odd rows."""

from __future__ import annotations

from tests.conftest import data_dir
from panelforge.llm.common import stored


def test_every_stage_takes_what_the_last_one_kept(spark):
    import corpus_pipeline

    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (5, None, None, None, None), (5, "", "en", "s", 0)], docs.schema)
    columns, docs = docs.columns, docs.union(odd)
    for name, stage in corpus_pipeline.STAGES:
        kept = stored(stage(spark, docs, folder), "test")
        assert kept.columns[:len(columns)] == columns, name
        assert stage(spark, docs.where("false"), folder).count() == 0, name
        if name != "source mix":
            assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
