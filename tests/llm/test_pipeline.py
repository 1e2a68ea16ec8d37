"""Stages of the corpus pipeline, one after another."""

from __future__ import annotations

import os

import corpus_pipeline
from shopscope.llm.tables import corpus_table


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = corpus_table(spark, folder, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        assert docs.columns == columns
        if name != "mixing":
            assert 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    ids = {r.id for r in packed.selectExpr("explode(pieces.doc_id) as id").distinct().collect()}
    assert ids == {r.doc_id for r in docs.where("trim(text) <> ''").select("doc_id").distinct().collect()}
