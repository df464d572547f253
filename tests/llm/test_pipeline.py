import os

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, data_root):
    folder = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == left


def test_empty_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.count() == 0
