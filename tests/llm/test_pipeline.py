"""The pipeline of all stages, on a small corpus."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    n, ids = docs.count(), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ids.columns, name
        if name != "source mixing":
            assert 0.5 * n < docs.count() <= n and docs.groupBy("doc_id").count().where("count > 1").count() == 0
            n = docs.count()
    assert corpus_pipeline.run(spark, small_dir).count() > 0


def test_stages_take_odd_and_empty_tables(spark, small_dir, odd_docs, no_docs):
    for docs in (odd_docs, odd_docs.unionByName(odd_docs), no_docs):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small_dir).count() >= (docs is not no_docs and name != "source mixing"), name


def test_documents_without_an_id_stay(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    good = corpus_pipeline.drop_poor_documents(spark, docs, small_dir).orderBy("doc_id").limit(2).collect()
    texts = {r.text for r in good}
    docs = docs.withColumn("doc_id", F.when(~F.col("doc_id").isin([r.doc_id for r in good]), F.col("doc_id")))
    found = corpus_pipeline.drop_poor_documents(spark, docs, small_dir).collect()
    assert texts <= {r.text for r in found} and all(r.doc_id is not None for r in found)
    unnamed = docs.where("doc_id IS NULL")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert {r.text for r in stage(spark, unnamed, small_dir).collect()} == texts
