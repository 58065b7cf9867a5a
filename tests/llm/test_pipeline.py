import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, kept = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001), "stage")
        assert docs.dtypes == columns and 0 < docs.count() <= kept
        kept = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    words = lambda table, text: sum(len((r[0] or "").encode().split()) for r in table.select(text).collect())
    assert words(packed.selectExpr("explode(pieces.text) AS text"), "text") == words(docs, "text")
