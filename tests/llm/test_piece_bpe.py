import os
import random

import sentencepiece
from pyspark.sql import functions as F

from tillroll.llm import piece_bpe

TEXTS = [
    None, "", " ", "  two  spaces ", "\n\n", "a\nb\tc", "Hello world, hello World!", "naïve café — ﬁne", "日本語と한국어", "😀😀 x 👩‍👩‍👧", "▁▁a ▁",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "http://a.b/c?d=e&f=1234567890", "<s> </s> <unk> <0x41>", "é   ​ ﻿", "\x00\x01 null",
    "don't 'quoted' (brackets) [x]{y} ...!!!???", "word " * 5000, "x" * 3000, "Erste! Zweite?Dritte.Vierte,fünf;sechs:sieben",
    "UPPER lower 123abc abc123 a1b2", "� ퟿ ÿ ā", "==== ---- ____ ####", "\r\n windows \r\n", "100 m².", "x³. ½! ①,",
]


def test_ids_and_texts_equal_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), piece_bpe.read_model(path)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").repartition(3)
    encoded = df.select("id", piece_bpe.encode(F.col("text"), model).alias("ids"))
    found = {r["id"]: r for r in encoded.withColumn("decoded", piece_bpe.decode(F.col("ids"), model)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_eos=True)
        assert found[i]["ids"] == ids, text
        assert found[i]["decoded"] == library.decode(ids), text


def test_ids_of_documents_equal_those_of_the_library(spark, small_tables):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), piece_bpe.PieceCodec(piece_bpe.read_model(path))
    for row in spark.read.parquet(f"{small_tables}/documents.parquet").collect():
        ids = library.encode(row["text"] or "", add_eos=True)
        assert list(memoryview(codec.encode(row["text"])).cast("i")) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_random_texts_of_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), piece_bpe.PieceCodec(piece_bpe.read_model(path))
    rng, pieces = random.Random(7), [p.replace(piece_bpe.SPACE, " ") for p in codec.scores]
    shown = {b for p in codec.scores for b in zip(p, p[1:], strict=False)}  # letters next to each other in some piece
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(30_000)] + [f"{a}{b} x{a}{b}{a}" for a, b in sorted(shown)]
    for text, ids in zip(texts, library.encode(texts, add_eos=True), strict=True):
        assert list(memoryview(codec.encode(text)).cast("i")) == ids, text


def test_empty_table(spark):
    model = piece_bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    none = spark.createDataFrame([], "id int, text string")
    assert none.select(piece_bpe.decode(piece_bpe.encode(F.col("text"), model), model)).collect() == []
