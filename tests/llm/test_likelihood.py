"""Log probabilities of whole texts; the texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from harvestline.llm import attention_lm

CHAIN = "red cat sat down near old blue door then big dog ran past green gate".split()


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json")


def _scores(spark, tokenizer, texts: dict[int, str]) -> dict[int, float]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    return {r["doc_id"]: r["score"] for r in attention_lm.score_texts(docs, tokenizer).collect()}


def test_score_depends_on_the_order_of_common_words(spark, tokenizer):
    shuffled = CHAIN * 4
    random.Random(0).shuffle(shuffled)
    texts = {i: " ".join((CHAIN * 5)[i % 15:][:60]) for i in range(300)}
    got = _scores(spark, tokenizer, texts | {1000: " ".join(CHAIN * 4), 1001: " ".join(shuffled)})
    assert got[1000] - got[1001] > 60


def test_weights_come_from_every_text_outside_the_fold(spark, tokenizer):
    # Backward chains stand only in texts whose ids have the greater hashes, where a sample by hash does not reach.
    ids = [r["id"] for r in spark.range(6000).orderBy(F.xxhash64("id")).collect()]
    texts = {i: " ".join((CHAIN if n < 2500 else CHAIN[::-1]) * 5) for n, i in enumerate(ids)}
    shuffled = CHAIN * 4
    random.Random(0).shuffle(shuffled)
    got = _scores(spark, tokenizer, texts | {10_000: " ".join(CHAIN[::-1] * 4), 10_001: " ".join(shuffled)})
    assert got[10_000] - got[10_001] > 40


def test_empty_and_repeated_rows(spark, tokenizer):
    rows = [(1, None), (2, ""), (3, "red cat"), (3, "red cat"), (None, "old door")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = attention_lm.score_texts(docs, tokenizer).collect()
    assert len(got) == 5 and all(r["score"] < 0 for r in got)
    assert len({r["score"] for r in got if r["doc_id"] == 3}) == 1
    assert attention_lm.score_texts(docs.limit(0), tokenizer).count() == 0


def test_scores_do_not_depend_on_the_size_of_the_word_table(spark, tokenizer, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join((CHAIN * 5)[i % 15:][:60])) for i in range(100)], "doc_id bigint, text string")

    def scores() -> list[float]:
        rows = attention_lm.score_texts(docs, tokenizer).orderBy("doc_id").collect()
        return [x for r in rows for x in (r["score"], r["base_score"])]

    whole = scores()
    monkeypatch.setattr(attention_lm, "COMMON_WORDS", 3)
    assert scores() == pytest.approx(whole, rel=1e-6)


def test_long_unbroken_strings_cost_their_whole_length(spark, tokenizer):
    draw = random.Random(1)
    string = "".join(draw.choice("bcdfghjklmnpqrstvwxz") for _ in range(2000))
    got = _scores(spark, tokenizer, {1: string, 2: string * 2, 3: "red cat"})
    assert got[2] < 1.8 * got[1] < -1000
