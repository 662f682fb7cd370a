"""Every stage of the corpus pipeline on small tables with odd rows; texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, source string, n_chars int, __row string, row int"
WORDS = [a + b + c for a in ("ra", "to", "mi", "ke") for b in ("ne", "lo", "vi", "da") for c in ("s", "n", "", "l")]


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words)) + "."


CLEAN = {i: _text(i, 60) for i in range(40)}
PASSAGE = " ".join(_text(900, 30).split()[:20])
BOILERPLATE = _text(901, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("stages"))
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    items = [("a", PASSAGE.upper()), ("b", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    """Clean texts, then NULL ids and texts, an exact and a near copy, a benchmark passage and a shared line."""
    rows = [*CLEAN.items(), (None, _text(100, 60)), (None, _text(101, 60)), (50, None), (51, ""), (52, CLEAN[3]), (3, CLEAN[3])]
    rows += [(60, f"{_text(60, 40)} {PASSAGE} {_text(61, 40)}"), (70, f"{BOILERPLATE}\n{_text(70, 60)}"), (71, f"{BOILERPLATE}\n{_text(71, 60)}")]
    spark.createDataFrame([(i, t, "s", len(t or ""), f"kept {i}", 7) for i, t in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def _apply(name: str, spark, docs, folder: str):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filtering_stages_keep_clean_documents_and_all_columns(spark, docs, folder, name):
    got = _apply(name, spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert {(i, t) for i, t in CLEAN.items() if i != 3} <= {(r["doc_id"], r["text"]) for r in rows}
    assert sum(r["doc_id"] is None for r in rows) == 2
    assert all(r["__row"] == f"kept {r['doc_id']}" and r["row"] == 7 for r in rows)
    assert _apply(name, spark, docs.limit(0), folder).count() == 0


def test_one_of_several_copies_stays(spark, docs, folder):
    kept = _apply("near copies", spark, docs, folder)
    assert kept.where(kept.text == CLEAN[3]).count() == 1


def test_documents_with_a_benchmark_passage_go(spark, docs, folder):
    kept = _apply("benchmark decontamination", spark, docs, folder)
    assert docs.count() - kept.count() == 1 and kept.where("doc_id = 60").count() == 0


def test_a_line_stays_only_where_it_comes_first(spark, docs, folder):
    kept = _apply("line dedup", spark, docs, folder)
    assert [r["doc_id"] for r in kept.where(kept.text.contains(BOILERPLATE)).collect()] == [70]
    assert kept.where("n_chars <> length(text)").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs saved tokenizers")
def test_every_document_is_packed(spark, docs, folder):
    packed = _apply("packing", spark, docs, folder)
    ids = lambda table: sorted(str(r["doc_id"]) for r in table.select("doc_id").collect())
    assert ids(packed) == ids(docs)
    assert packed.groupBy("bin_id").sum("n_tokens").where("`sum(n_tokens)` > 2048").count() == 0
    assert _apply("packing", spark, docs.limit(0), folder).count() == 0
