"""The corpus pipeline on a table of odd rows."""

import random

import corpus_pipeline
from tests.llm import documents


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    texts = documents.odd_texts()
    docs = documents.table(spark, texts)
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    columns = docs.columns
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns, name
    left = {r["doc_id"] for r in docs.collect()}
    sequences = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in sequences.select("doc_id").distinct().collect()} == left
    # The first of each group of equal or nearly equal texts stays, and everything without a copy.
    assert {0, 4, 8, 9, 10, 11, 12, 13} <= left and not left & {1, 14, 15, 16, 17, 18}
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    rng = random.Random(4)
    text, unique = documents.sentence(rng, 60), documents.sentence(rng, 60)
    rows = [(1, text), (2, text + " more"), (2, unique), (None, text)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in left.collect()} == {(1, text), (2, unique), (None, text)}
