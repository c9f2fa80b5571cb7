"""The corpus pipeline on a table with odd rows: every stage keeps the columns and does its work."""

from __future__ import annotations

from corpus import SCHEMA, made_up_rows

import corpus_pipeline


def test_stages_keep_columns_and_good_documents(spark, scratch):
    rows = made_up_rows()
    leak = rows[20][1]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, scratch), "test-stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        counts.append(docs.count())
    left = {r["doc_id"] for r in docs.collect()}
    assert counts == sorted(counts, reverse=True) and 20 not in left and {30, 40, 50} <= left
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} == left
