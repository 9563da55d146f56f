"""The corpus pipeline on a small made-up folder of tables."""

import corpus_pipeline
from tests.llm.corpus import documents, made_up_texts


def test_stages_keep_clean_documents(spark, tmp_dir):
    texts = made_up_texts()
    item = "What do seven quiet herons carry over the frozen river? Twelve silver spoons"
    texts += [f"before {item} after", "token = made0up0value and more words"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    spark.createDataFrame([(7, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tmp_dir).cache()
        assert kept.schema.names == docs.schema.names, name
    rows = {r.doc_id: r for r in kept.collect()}
    assert 7 * (len(texts) - 2) not in rows
    assert rows[7 * (len(texts) - 1)].text == "[secret] and more words"
    seen = {(t or "").lower() for t in texts[:-2]}
    assert 0.6 * len(seen) < len(rows) <= len(texts)
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(rows)
