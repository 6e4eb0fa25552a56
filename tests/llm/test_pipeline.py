import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_leave_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, tables)
    assert good.columns == docs.columns and 0.5 * docs.count() < good.count() < docs.count()
    assert corpus_pipeline.run(spark, tables).select("doc_id").distinct().count() > 0.5 * docs.count()


def test_decisions_on_made_up_documents(spark, scratch):
    import random

    rng = random.Random(1)
    prose = lambda: " ".join(rng.choices([f"w{i}" for i in range(500)], k=60))
    copied, item = prose(), prose()
    # The credential is made up for the test.
    texts = {1: copied, 2: copied, 3: f"{prose()} {item} {prose()}", 4: f"{prose()} password=abcdefghijklmnop", 5: None, 6: prose()}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    ids = lambda df: {r["doc_id"] for r in df.collect()}
    assert ids(corpus_pipeline.distinct_documents(spark, docs, scratch)) == {1, 3, 4, 5, 6}
    assert ids(corpus_pipeline.documents_without_leaks(spark, docs, scratch)) == {1, 2, 4, 5, 6}
    clean = {r["doc_id"]: r for r in corpus_pipeline.documents_without_secrets(spark, docs, scratch).collect()}
    assert clean[6]["text"] == texts[6] and clean[4]["text"].endswith("password=[secret]") and clean[5]["text"] is None
    assert clean[4]["n_chars"] == len(clean[4]["text"])
    tokens = corpus_pipeline.tokens(spark, docs.where(F.col("doc_id").isin(5, 6)), scratch)
    assert {r["doc_id"]: r["n_tokens"] for r in tokens.collect()}[5] == 1
