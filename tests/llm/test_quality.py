import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import jobs, quality


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = jobs.quality_scores(spark, tables).join(labels, "doc_id").where("held_out").select("score", "quality").toPandas()
    ranks = scored["score"].rank()
    good = scored["quality"] == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.9 and ((scored["score"] >= 0.5) == good).mean() > 0.9


def test_copies_of_a_text_are_chosen_like_other_rows(spark, monkeypatch):
    chosen = []

    def measured(rows, *columns):
        chosen.append(rows.groupBy("text", "shard").count().collect())
        return grouped(rows, *columns)

    df = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 'the same', concat('text ', id)) as text", "cast(id % 3 = 0 as int) as label")
    grouped = type(df).groupBy
    counted = lambda rows, *columns: measured(rows, *columns) if columns == ("shard",) else grouped(rows, *columns)
    monkeypatch.setattr(type(df), "groupBy", counted)
    quality.train(df, "text", "label", most_rows=400, shards=4, id_col="id")
    copies = [r["count"] for r in chosen[0] if r["text"] == "the same"]
    assert len(copies) == 4 and 120 < sum(copies) < 280 and max(copies) < 100
    assert 300 < sum(r["count"] for r in chosen[0]) < 500


def test_odd_texts_and_labels_have_scores(spark):
    rows = [(None, 1), ("", 0), (" \n", None), ("a", 7), ("good words here", 1), ("BAD WORDS!!", 0), ("x " * 100000, 1)] * 2
    df = spark.createDataFrame([(*r, "x") for r in rows], "text string, label int, shard string")
    weights = quality.train(df, "text", "label")
    scores = [r[0] for r in df.select(quality.score(F.col("text"), weights)).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2]
    assert np.array_equal(quality.train(df.repartition(5), "text", "label"), weights)
    none = quality.train(df.where("false"), "text", "label")
    assert df.select(quality.score(F.col("text"), none)).distinct().collect() == [(0.5,)]
