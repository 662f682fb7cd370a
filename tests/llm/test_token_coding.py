"""Token coding and counting against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from harvestline.llm import simple8b, token_counts, token_files
from harvestline.llm.encoding import WordEncoder

TEXTS = ["", " ", "One two, three.\nFour", "a  b\t\n c", "x <|endoftext|> y", "Été ÉTÉ Σας", "It's (done)... ÉTÉ!!! x$$ 'so', a. b.c\nWord, word?! 3%\tword!", "word " * 3000, None, "One two, three.\nFour"]


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("high", [1, 2, 50_000, 2**61, 2**64 - 1])
def test_words_hold_the_numbers_they_were_made_from(size, high):
    values = np.random.default_rng(size).integers(0, high, size, dtype=np.uint64)
    words, blocks = simple8b.encode(values)
    assert (simple8b.decode(words) == values).all()
    if len(blocks) > 1:
        assert (simple8b.decode(words[blocks[1]:]) == values[simple8b.BLOCK:]).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_agrees_with_the_library(name):
    texts = [t or "" for t in TEXTS]
    want = [e.ids for e in Tokenizer.from_file(_path(name)).encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(open(_path(name), encoding="utf-8").read())
    ids, sizes = encoder.encode(texts)
    assert ids.tolist() == [i for ids in want for i in ids]
    assert sizes.tolist() == encoder.count(texts).tolist() == [len(i) for i in want]


@pytest.mark.parametrize("text", ["a" * 4000, "ab cd\n" * 900, " " * 3000 + "b", "é\n\n  x" * 700, "<|endoftext|>" * 300])
def test_spliced_chunks_count_like_the_whole_text(text):
    encoder = WordEncoder(open(_path("byte_bpe_50k.json"), encoding="utf-8").read())
    assert token_counts.splice_count(encoder, text, chunk=500, overlap=20) == len(encoder.whole([text])[0])


def test_files_return_every_document_in_order(spark, scratch_dir):
    rows = [(i if i != 4 else None, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    path = f"{scratch_dir}/ids"
    token_files.write_token_files(docs, _path("word_bpe_49k.json"), path, end_id=2)
    got = sorted(token_files.document_digests(spark, path).collect(), key=lambda r: r["start"])
    encode = Tokenizer.from_file(_path("word_bpe_49k.json")).encode
    start, want = 0, []
    for i, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_counts.token_counts(none, _path("byte_bpe_50k.json")).count() == 0
    token_files.write_token_files(none, _path("word_bpe_49k.json"), f"{scratch_dir}/none", end_id=2)
    assert token_files.document_digests(spark, f"{scratch_dir}/none").count() == 0
