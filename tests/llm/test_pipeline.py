import os

import corpus_pipeline


def test_stages_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.keep_table(stage(spark, docs, small), name.replace("_", "-"))
        assert docs.columns == before.columns
        counts.append((before.count(), docs.count()))
    assert counts[0][1] < counts[0][0] and counts[1][1] < counts[1][0]
    assert counts[2][0] == counts[2][1] == counts[3][0] == counts[3][1] > 0
    rows = docs.collect()
    assert any(r.text != texts[r.doc_id] for r in rows) and all(r.n_chars == len(r.text) for r in rows)
    packed = corpus_pipeline.pack_sequences(spark, docs, small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in rows}


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_no_documents(spark, small, tmp_path):
    spark.read.parquet(f"{small}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{small}/benchmark.parquet", f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
