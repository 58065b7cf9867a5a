import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from spindex.llm.pieces import decode, encode, encode_checked, load_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
def test_equals_the_library_and_decodes(spark, sf0001):
    """Documents, and texts made up for the test: white space, unknown characters, long words, names of control pieces."""
    rng = random.Random(2)
    texts = [None, "", " ", "   a  b ", "\n\t", "<s> </s> <0x0A> <unk>", "\U0001f600 ﬁ ① é́ \x00 x", "a" * 3000, " " * 40 + "x", "the" * 400 + "中文字" * 300]
    texts += ["".join(rng.choice("aeinrst  \nTé中") for _ in range(rng.randrange(600))) for _ in range(200)]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    pieces, model = load_pieces(MODEL), SentencePieceProcessor(model_file=MODEL)
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4).withColumn("ids", encode("text", pieces))
    for row in frame.withColumn("back", decode("ids", pieces)).withColumn("checked", encode_checked("text", pieces)).collect():
        text = texts[row.id]
        assert row.ids == (None if text is None else model.encode(text)), repr(text)[:80]
        assert row.back == text
        assert row.checked == (row.ids, True)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(encode("text", load_pieces(MODEL))).count() == 0
