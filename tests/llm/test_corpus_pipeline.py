"""The whole pipeline over a small corpus."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabularies")
def test_stages_follow_each_other(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns
        kept = out.count()
        assert 0 < kept
        if name != "mix":
            assert kept < docs.count() and out.select("doc_id").distinct().count() == kept
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.where("length > 0 and octet_length(ids) = 4 * length").count() == packed.count() > 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabularies")
def test_sequences_follow_the_stored_order(spark, tmp_path):
    # The later file is the larger one, which Spark reads first.
    rows = [(i, "word " * (100 if i < 300 else 900)) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(2, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "docs"))
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(str(tmp_path / "docs")), "").where(f"sequence_id < {1 << 62}")
    first = [r.first for r in packed.groupBy("sequence_id").agg({"doc_id": "min"}).toDF("sequence_id", "first").orderBy("sequence_id").collect()]
    quarter = len(first) // 4
    assert quarter > 10 and max(first[:quarter]) < min(first[-quarter:])


def test_odd_documents_pass_the_text_stages(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("n_chars", "size")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            path = str(tmp_path / f"{name}-{table is docs}-{len(list(tmp_path.iterdir()))}")
            stage(spark, table, odd).write.parquet(path)
            table = spark.read.parquet(path)
            assert table.columns == docs.columns
