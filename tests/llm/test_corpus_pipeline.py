"""The stages of the corpus pipeline one after another."""

from __future__ import annotations

import corpus_pipeline
from courtside.llm import balanced_shards


def test_stages_keep_columns_and_clean_documents(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == columns and docs.count() >= 0.8 * before, name
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {r["doc_id"]: r["text"] for r in tokens.collect()} == texts


def test_documents_stay_when_no_language_is_labelled(spark, small_dir):
    rows = [(1, "Some text.", None), (2, None, None), (3, " 12 ", None), (4, "Ünd", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_known_language(spark, docs, small_dir)
    assert {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_empty_texts_share_a_shard(spark):
    rows = [(i, None if i % 80 == 0 else "" if i % 40 == 0 else f"text {i}") for i in range(1600)]
    shards = balanced_shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r["shard"] for r in shards if r["size"] == 1}) == 1
    assert len({(r["shard"], r["slot"]) for r in shards}) == 1600
