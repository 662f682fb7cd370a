"""Resampling, repeated passages and hard negatives against brute force; all texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestline.llm import hard_negatives, repeated_passages, resampling, suffixes

WORDS = [a + b for a in ("ra", "To", "mi", "ké", "su", "9") for b in ("ne", "lo", "VI", "da", "pu", "sh")]


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Documents with NULL and empty texts, copies, passages shared and repeated, and one long text."""
    shared = _text(1, 60)
    rows = [(1, shared), (2, shared), (3, None), (4, ""), (5, _text(5, 3)), (6, "ab" * 90), (7, "x" * 99), (8, _text(8, 20) + shared[20:150] + _text(9, 9))]
    rows += [(9, _text(10, 40) * 3), (10, _text(11, 60_000)), (11, "é" * 200), (12, shared[:99]), (13, "y" + shared[:100])]
    return rows + [(20 + i, _text(i + 20, 25) + shared[i:i + 130]) for i in range(20)]


def _docs(spark, rows):
    """The documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "z", 1, 2) for r in rows], "doc_id bigint, text string, part string, block int, rank int")


def _features(text: str, longest: int) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_agrees_with_a_direct_computation(spark, texts, longest):
    aim = [_text(1, 30), None, _text(99, 50)]
    runs = {i: _features(t, longest) for i, t in texts}
    used, wanted = Counter(b for r in runs.values() for b in r), Counter(b for t in aim for b in _features(t, longest))
    n, m = sum(used.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (n + 10_000) / ((used[b] + 1) * (m + 10_000))))
    want = {}
    for i, found in runs.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-want[i][2], i) for i, t in texts if len(_features(t, 1)) >= 20)
    for place, (_, i) in enumerate(able[:30 * len(able) // 100]):
        want[i][3] = place + 1
    target = spark.createDataFrame([(t,) for t in aim], "text string")
    got = resampling.draw_like_target(_docs(spark, texts), target, percent=30, max_words=longest).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == want


def test_draw_from_empty_tables_null_ids_and_repeated_rows(spark, texts):
    docs = _docs(spark, [(None, _text(3, 30)), (None, _text(3, 30)), *texts])
    assert resampling.draw_like_target(docs.limit(0), docs).count() == 0
    drawn = resampling.draw_like_target(docs, docs.limit(0), percent=100).where("rank is not null")
    assert sorted(r["rank"] for r in drawn.collect()) == list(range(1, drawn.count() + 1))


def _without_repeats(rows: list, length: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            passage = data[at:at + length]
            gone[at:at + length] |= passage in seen
            seen.add(passage)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        out[doc_id] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return out


@pytest.mark.parametrize("options", [{}, {"group_bytes": 20_000}, {"common": 2}, {"length": 40}])
def test_repeated_passages_go_and_all_else_stays(spark, texts, options):
    want = _without_repeats(texts, options.get("length", 100))
    got = repeated_passages.remove_repeated_passages(_docs(spark, texts), with_text=True, **options).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept"]).hexdigest() for r in got)
    assert sum(w[1] for w in want.values()) > 1_000


def test_one_of_equal_rows_keeps_its_text(spark):
    rows = [(None, _text(1, 50))] * 3 + [(7, _text(2, 50))] * 2
    docs = _docs(spark, rows)
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in got) == [(0, False), (0, True), (0, True), (7, False), (7, True)]
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_suffixes_are_sorted_and_prefixes_measured():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(1, 90)).astype(np.uint8)
        data = text.tobytes()
        want = sorted(range(len(data)), key=lambda i: data[i:])
        assert suffixes.suffix_array(text, 100).tolist() == want
        some = rng.random(len(data)) < 0.3
        assert suffixes.suffix_array(text, 100, some).tolist() == [i for i in want if some[i]]
        shared = [next((k for k, (x, y) in enumerate(zip(data[a:], data[b:])) if x != y), len(data) - max(a, b)) for a, b in zip(want, want[1:])]
        assert suffixes.common_prefixes(text, np.array(want), 100).tolist() == [0, *shared]


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2)])
def test_hilbert_curve_visits_neighbouring_cells(dims, bits):
    side = 1 << bits
    cells = np.stack(np.meshgrid(*[np.arange(side)] * dims), axis=-1).reshape(-1, dims)
    keys = hard_negatives.hilbert_keys(cells, np.zeros(dims, np.int64), np.full(dims, side), bits)
    order = sorted(range(len(cells)), key=keys.__getitem__)
    assert len(set(keys)) == side**dims
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def _mined(rows: list, every: int) -> list:
    usable = [(i, v, label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in usable]
    out = []
    for a, va, la in (r for r in whole if r[0] % every == 0):
        ranked = sorted((-int(va @ v), i, label) for i, v, label in whole)
        for minus, p, _ in [r for r in ranked if r[2] == la and r[1] != a][:5]:
            fits = [(i, -s) for s, i, label in ranked if label != la and 50 * -minus <= 100 * -s <= 95 * -minus and i != a]
            out += [(a, p, n + 1, i, -minus, s) for n, (i, s) in enumerate(fits[:3])]
    return sorted(out)


def _vectors() -> list:
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 0.3, (4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.15, 6)).tolist(), int(i % 4 if i % 7 else (i + 1) % 4)) for i in range(400)]
    rows += [(400 + i, rows[1][1], 1) for i in range(100)]  # one vector many times
    return rows + [(500, None, 1), (510, rows[0][1], None), (520, [float("nan")] + [0.0] * 5, 1), (530, [None] + [0.0] * 5, 2), (None, rows[0][1], 1)]


@pytest.mark.parametrize("options", [{}, {"file_rows": 20, "anchor_batch": 7}])
def test_hard_negatives_agree_with_scoring_all_rows(spark, options):
    rows = _vectors()
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, id int, anchor string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options)
    assert sorted(tuple(r) for r in got.collect()) == _mined(rows, 10)


def test_hard_negatives_of_nothing_and_of_repeated_rows(spark):
    rows = _vectors()[:60]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") < 0).count() == 0
    got = hard_negatives.mine_hard_negatives(table.unionByName(table.where("vec_id = 10")), F.col("vec_id") == 10).collect()
    assert len(got) == 2 * len(set(got)) > 0


def test_zone_maps_spare_files_that_no_window_reaches(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = [(i, [int(x) for x in rng.integers(0, 9, 3) + 500 * (i % 2)], i % 2) for i in range(200)]
    blocks = f"{scratch_dir}/blocks"
    hard_negatives.write_blocks(spark.createDataFrame([(i, label, v) for i, v, label in rows], "id bigint, label bigint, vector array<bigint>"), blocks, 25)
    zones = hard_negatives.zone_map(spark, blocks)
    one = np.ones((1, 1), np.int64)
    search = hard_negatives.Search(np.array([-1]), np.array([0]), np.array([[1, 1, 1]]), 1400 * one, 1600 * one, 3, False)
    chosen = hard_negatives.needed_files(zones, search)
    assert 0 < len(chosen) < zones.select("file").distinct().count()
    assert {r["label"] for r in spark.read.parquet(*chosen).collect()} >= {1}
    assert spark.read.parquet(*chosen).where("label = 1").count() == 100
