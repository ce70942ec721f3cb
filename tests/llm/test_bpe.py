"""Chunked encoding equals encoding the whole text, and decoding gives the text back."""

import os

import pytest

from keyshelf.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("chunk,overlap", [(bpe.CHUNK, bpe.OVERLAP), (50, 12)])
def test_whole_texts(spark, chunk, overlap):
    # Invented texts with odd white space, contractions, long runs and no words at all.
    texts = [None, "", "a", "I'll say  it's\n\n fine \t\n'd", "x" * 400, " " * 300 + "y", "né 12345 日本語のテキスト " * 30,
             "don't   stop\n\n" * 40, "a\n\n\nb " * 60, "😀 " * 90, "<|endoftext|> is text"] + ["same words again " * 20] * 3
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, row_no string")
    got = bpe.decode(bpe.encode(docs, RANKS, chunk=chunk, overlap=overlap), RANKS).collect()
    whole = bpe._encoder(RANKS)
    assert sorted((r.doc_id, r.text or "", r.ids, bytes(r.bytes).decode()) for r in got) == sorted(
        (i // 2, t or "", whole.encode_ordinary(t or ""), t or "") for i, t in enumerate(texts))
    assert got[0].row_no == "x"
    # In one pass, and beside a column of the same name.
    both = bpe.encode(docs.withColumnRenamed("row_no", "ids"), RANKS, decoded="back", chunk=chunk, overlap=overlap).collect()
    assert sorted((r.doc_id, r.text or "", r.ids, bytes(r.back)) for r in both) == sorted((r.doc_id, r.text or "", r.ids, bytes(r.bytes)) for r in got)


def test_empty_table(spark):
    assert bpe.encode(spark.createDataFrame([], "text string"), RANKS).count() == 0
