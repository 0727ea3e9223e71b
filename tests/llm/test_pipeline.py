"""The corpus pipeline from documents to packed sequences."""

import os

import corpus_pipeline
from zscorer.llm.near_duplicates import near_duplicate_groups
from zscorer.llm.queries import table


def test_one_document_of_each_group_of_near_duplicates_is_packed(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pieces = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(pieces.columns)
    packed = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    docs = table(spark, folder, "documents")
    groups = near_duplicate_groups(docs).collect()
    members = [r["component_id"] for r in groups if r["doc_id"] in packed]
    assert len(members) == len(set(members)) > 0.7 * len({r["component_id"] for r in groups})


def test_empty_tables_give_no_sequences(spark, data_root, scratch):
    for name in ("documents", "labels", "benchmark"):
        table(spark, os.path.join(data_root, "sf0.001"), name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
