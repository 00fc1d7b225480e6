"""The document pipeline on a few made-up rows with nulls, repeated ids and further columns."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    # Sentences and the credential are made up for this test.
    story = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"plain text number {i} about something else {i * 7}", "a", 5) for i in range(40)]
    rows += [(100 + i, f"you absolute rudeword and more text {i}", "a", 5) for i in range(40)]
    rows += [(200, story, "b", 5), (201, story.upper(), "b", 5), (202, story + " end", None, 5), (None, "password = abcdefghijklmn", "c", 5), (300, None, "c", None), (300, "repeated id", "c", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string, n_chars int")
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0) for i in range(40)] + [(100 + i, 1) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.schema == documents.schema
    kept = {(row.doc_id, row.text) for row in docs.collect()}
    assert {doc_id for doc_id, _ in kept if doc_id is not None and doc_id < 200} == set(range(40))
    assert len([doc_id for doc_id, _ in kept if doc_id in (200, 201, 202)]) == 1
    assert {(None, "[ASSIGN]"), (300, None), (300, "repeated id")} <= kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert packed.select("doc_id").distinct().count() == len({doc_id for doc_id, _ in kept})


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
def test_same_documents_stay_however_files_are_split(spark, scratch, stage):
    # Made-up texts without any words in common, each of them twice.
    rows = [(i, " ".join(f"w{i % 200}x{j}" for j in range(12))) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8).write.parquet(scratch)
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "8")
        kept = stage(spark, spark.read.parquet(scratch), scratch)
        spark.conf.set(setting, "1")
        texts = [row.text for row in kept.collect()]
    finally:
        spark.conf.unset(setting)
    assert sorted(texts) == sorted({text for _, text in rows})
