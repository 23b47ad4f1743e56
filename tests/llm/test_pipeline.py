"""The corpus pipeline and the jobs over whole tables."""

from __future__ import annotations

import zlib

import corpus_pipeline
from carelens.llm import jobs


def test_pipeline_keeps_good_text_once(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
        assert docs.schema == documents.schema, name
    texts = [row.text for row in docs.collect()]
    assert 0 < len(texts) == len(set(texts)) < documents.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, f"{data_root}/sf0.001")
    assert packed.select("doc_id").distinct().count() == len(texts)


def test_stages_take_odd_rows(spark, data_root, odd_documents, odd_rows, no_documents):
    for documents in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, documents, f"{data_root}/sf0.001").collect()
    copies = corpus_pipeline.drop_near_copies(spark, odd_documents, "")
    assert copies.count() == len({row[0] for row in odd_rows} - {2, 3})  # 1 to 3 have no words


def test_quality_scores_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [row for row in jobs.quality_scores(spark, folder).collect() if row.held_out and row.doc_id in labels]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in scored)
    assert sum(row.predicted == labels[row.doc_id] for row in scored) >= 0.9 * len(scored)
