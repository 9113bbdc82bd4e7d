"""The whole corpus pipeline on small made-up documents, odd rows included."""

import os

import pytest

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")


def test_stages_follow_each_other(spark, tmp_path):
    import corpus_pipeline

    text = lambda k: " ".join(f"the w{k}x{j} of that v{k}x{j} and" for j in range(20))
    leak = " ".join(f"item{j} the answer" for j in range(12))
    rows = [(k, text(k), f"s{k % 3}") for k in range(30)] + [(100, text(1), "s0"), (101, text(40) + " " + leak, "s1"),
                                                            (102, "### " * 90, "s1"), (103, None, None), (104, text(50), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids <= {*range(30), 104} and len(ids) > 20
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} == ids and "ids_crc32" in out.columns
