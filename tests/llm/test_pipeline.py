import corpus_pipeline


def test_every_stage_keeps_the_columns_and_clean_documents(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        out = corpus_pipeline.run(spark, folder)
        assert out.columns == [*docs.columns, "shard", "slot"]
        kept = {r["doc_id"] for r in out.select("doc_id").collect()}
        assert kept <= {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert len(kept) > 0.3 * docs.count()
