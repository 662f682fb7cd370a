"""Document operators against brute force on small rows; texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from harvestline.llm import attention_lm, decontaminate, line_dedup, line_labels, packing, quality, simhash, warc

WORDS = [f"{a}{b}" for a in ("ra", "to", "mi", "ke", "su") for b in ("ne", "lo", "vi", "da", "pu", "sh")]


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = _text(1, 60)
    rows = [(1, base), (2, base), (3, base.replace(" ", "  ", 1)), (4, None), (5, ""), (6, _text(2, 80)), (6, _text(2, 80)), (None, _text(3, 40))]
    rows += [(10 + i, f"{_text(i + 10, 30)}\n{base} {_text(i, 2)}\n\n{_text(9, 25)}") for i in range(5)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, n_words string")


def test_benchmark_passages_are_found_word_for_word(spark, docs):
    passage = " ".join(_text(1, 60).split()[20:45]).upper()
    items = spark.createDataFrame([("a", passage), ("b", "Su?"), ("c", None), (None, _text(77, 30))], "item_id string, text string")
    got = decontaminate.contamination(docs, items).collect()
    assert len(got) == docs.count()
    hits = {r["doc_id"]: (r["n_hit"], r["n_items"]) for r in got if r["contaminated"]}
    assert hits == {i: (25, 1) for i in (1, 2, 3, 10, 11, 12, 13, 14)}
    assert decontaminate.contamination(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontaminate.contamination(docs.limit(0), items).count() == 0


def test_edited_passages_are_found_with_slack(spark):
    words = [f"w{i}x" for i in range(12)]
    edited = " ".join(words[:6] + ["extra"] + words[6:])
    docs = spark.createDataFrame([(1, edited)], "doc_id bigint, text string")
    terms = decontaminate.item_terms(spark.createDataFrame([("a", " ".join(words))], "item_id string, text string"), 10)
    index = decontaminate.positional_index(docs, terms.select("word").distinct())
    assert decontaminate.matches(index, terms, 10).count() == 0
    assert decontaminate.matches(index, terms, 10, slack=2).count() > 0


def _similar(a: str, b: str) -> bool:
    x, y = set(a.lower().split()), set(b.lower().split())
    return bool(x and y) and len(x & y) >= 0.8 * len(x | y)


def test_later_similar_lines_go(spark):
    rows = [(i, "\n".join([_text(i % 7, 40 + i % 3), "", _text(i, 3)])) for i in range(40)] + [(50, None), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            if not any(_similar(line, s) for s in seen):
                kept.append(line)
            seen.append(line)
        want[i] = None if text is None else "\n".join(kept)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).select("row.*").collect()}
    assert got == want
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_line_goes_that_resembles_its_neighbour_but_not_the_first_of_the_group(spark):
    words = [f"w{i}" for i in range(64)]
    # Each line differs from the one before it in two more words, so only near neighbours resemble each other.
    chain = [" ".join(f"{w}c" if i < 2 * step else w for i, w in enumerate(words)) for step in range(8)]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id bigint, text string")

    want = {b for a, b in combinations(range(8), 2) if _similar(chain[a], chain[b])}
    got = line_dedup.remove_repeated_lines(docs).where("emptied").select("row.doc_id").collect()
    assert {r["doc_id"] for r in got} == want
    assert not _similar(chain[0], chain[7]) and 7 in want


def test_short_line_with_one_changed_word_goes(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:9] + ["other"] + words[10:]), " ".join(words[:9] + ["a", "b", "c"] + words[12:]), None, " ".join(words)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2 + [(None, "alone here")], "doc_id bigint, text string")
    got = line_dedup.remove_repeated_lines(docs).select("row.doc_id", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(0, 0), (1, 1), (2, 0), (3, 0), (4, 1)] * 2 + [(None, 0)], key=str)


def test_texts_are_cut_into_lines_and_words_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(i, f"{_text(i % 4, 30)}\nx{i}") for i in range(20)] + [(None, None)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "doc_id bigint, text string")
    assert line_dedup.repeated_lines(docs).count() == 16
    assert read.value == len(rows)


def test_only_lines_of_crowds_are_compared_with_early_ones_first(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghij", k=8))

    def copies(n: int) -> list[str]:
        words = [word() for _ in range(40)]
        return [" ".join(words[:at] + [word()] + words[at + 1:]) for at in range(n)]

    def later_lines(texts: list[str]) -> int:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        prefixes = line_dedup._prefixes(line_dedup.corpus_lines(docs), 0.8).checkpoint()
        return line_dedup._with_earliest(prefixes, 0.8).select("a").distinct().count()

    assert later_lines([text for _ in range(30) for text in copies(2)]) == 0
    assert later_lines(copies(40)) >= 30


def test_index_meets_every_pair_with_four_shared_bytes():
    assert all(any(set(s) <= set(c) for s in simhash.index_positions(4)) for c in combinations(range(8), 4))


def test_near_copies_agree_with_all_pairs(docs):
    got = simhash.near_copies(docs).collect()
    prints = [int(r["fingerprint"], 16) for r in got]
    group = [{i} for i in range(len(got))]
    for a, b in combinations(range(len(got)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    for i, row in enumerate(got):
        assert row["component_id"] == min((got[j]["doc_id"] for j in group[i] if got[j]["doc_id"] is not None), default=None)


def test_packing_respects_space_sources_and_copies(spark):
    rng = random.Random(0)
    rows = [(i, rng.choice([0, 5, 60, 90, 250]), rng.choice(["a", "b", "c", None]), rng.choice([1, 2, None])) for i in range(300)]
    lengths = spark.createDataFrame([*rows, (None, None, None, None), rows[0]], "doc_id bigint, n_tokens bigint, source string, cluster int")
    got = packing.pack_documents(lengths, capacity=100).toPandas()
    assert got.n_tokens.sum() == sum(r[1] for r in rows) + rows[0][1]
    assert got.groupby("bin_id").n_tokens.sum().max() <= 100
    named = got[got.n_tokens < 100].merge(spark.createDataFrame(rows[1:], lengths.schema).toPandas()[["doc_id", "source"]], on="doc_id")
    assert not named.dropna(subset=["source"]).duplicated(["bin_id", "source"]).any()


def test_quality_model_separates_held_out_texts():
    rng = np.random.default_rng(0)
    good, poor = rng.normal(1, 1, (900, 4)), rng.normal(-2, 1, (600, 4))
    mixture = np.concatenate([good[300:600], poor[:300]])
    model = quality.fit(good[:300], lambda f: f(mixture[:200]) + f(mixture[200:]))
    assert 0.35 < model.prior < 0.65
    assert (model.score(good[600:]) > 0.5).mean() > 0.9 and (model.score(poor[300:]) < 0.5).mean() > 0.9


def test_quality_is_learned_from_a_table(spark):
    shouting = lambda i: f"{_text(i, 4).upper()}!! $$ " * 12
    rows = [(i, shouting(i) if i % 3 == 0 else _text(i, 60 + i % 40) + ".") for i in range(600)]
    odd = [(None, _text(1, 50)), (600, None), (600, None), (601, ""), (602, _text(7, 70) + "."), (602, _text(7, 70) + "."), (603, _text(8, 90_000))]
    docs = spark.createDataFrame([(*r, 0, b"") for r in rows + odd], "doc_id bigint, text string, quality int, f binary")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), "x") for i in range(300)] + [(None, 1, "x"), (1, None, "x")], "doc_id bigint, quality int, text string")
    model = quality.fit_quality_model(docs, labels)
    got = quality.score_quality(docs, model).toPandas()
    assert len(got) == len(rows + odd) and got.score.between(0, 1).all()
    held_out = got[got.doc_id.between(300, 599)]
    assert (held_out.predicted == (held_out.doc_id % 3 > 0)).all()
    assert got[got.doc_id == 602].score.nunique() == 1
    # The number of trusted texts is bounded; what is not labelled counts in full at any bound.
    features = lambda t: np.array(quality.text_features((t or "").encode()))
    mean = np.mean([features(t) for _, t in rows + odd], 0)
    assert np.allclose(quality.fit_quality_model(docs, labels, most=50).middle, mean)
    for none in (quality.fit_quality_model(docs.limit(0), labels), quality.fit_quality_model(docs, labels.limit(0))):
        assert quality.score_quality(docs, none).where("score <> 0.5").count() == 0


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    model = line_labels.LineModel(rng.normal(size=line_labels.FEATURES), rng.normal(size=(2, 2)))
    x = rng.normal(size=(6, line_labels.FEATURES))
    score = lambda y: sum(x[i] @ model.emit * y[i] for i in range(6)) + sum(model.stay[y[i], y[i + 1]] for i in range(5))
    best = max(np.ndindex(*[2] * 6), key=score)
    assert model.label(np.concatenate([x, x[:0], x]), np.array([6, 0, 6])).tolist() == [bool(b) for b in best] * 2


def test_repeated_words_agree_with_windows():
    for seed in range(20):
        words = [w.encode() for w in _text(seed, 30).split()] * (1 + seed % 2) + [b"end"]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        assert line_labels.repeated_words(words) == len(inside)


def test_quality_rules_on_odd_rows(docs):
    got = line_labels.quality_rules(docs, line_labels.LineModel.all_content()).collect()
    assert len(got) == docs.count()
    assert all(r["base_failed"] and not r["kept"] and r["n_words"] == 0 for r in got if r["doc_id"] in (4, 5))


def test_attention_gradient_follows_the_loss():
    rng = np.random.default_rng(0)
    model = attention_lm.starting_model(np.arange(10), np.ones(10), np.ones((64, 64)))
    classes, wanted = rng.integers(0, 64, (2, 32)), rng.integers(0, 64, (2, 16))
    known, asked = np.ones((2, 32), bool), np.ones((2, 16), bool)
    model.tables = {n: a.astype(np.float64) for n, a in model.tables.items()}

    def loss() -> float:
        logits = model._forward(classes, known)[0]
        return float((np.log(np.exp(logits).sum(-1)) - np.take_along_axis(logits, wanted[..., None], -1)[..., 0]).mean())

    made = model.learn(classes, known, wanted, asked)
    for name, table in model.tables.items():
        at = np.unravel_index(np.abs(made[name]).argmax(), table.shape)
        before = loss()
        table[at] += 1e-5
        assert abs((loss() - before) / 1e-5 - made[name][at]) < 1e-3 * max(1, abs(made[name][at]))
        table[at] -= 1e-5


def test_records_can_be_read_back(spark):
    rows = [(1, "https://a.example/", "<p>Caf&eacute; <b>bar</b></p><script>no</script>", "HTTP/1.1 200 OK\nServer: x", "urn:uuid:1"), (2, None, None, None, None), (3, "u", "", None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, headers string, id string")
    made = warc.derive_records(pages, "page_id", "url", "html", record_id="id", headers="headers")
    kinds = sorted((r["page_id"], r["warc_type"]) for r in made.collect())
    assert kinds == [(1, "conversion"), (1, "metadata"), (2, "metadata"), (3, "conversion"), (3, "metadata")]
    data = bytes(made.where("page_id = 1 and warc_type = 'conversion'").select(warc.record_bytes()).first()[0])
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert rest[:int(fields["Content-Length"])].decode() == "Café bar" and fields["WARC-Refers-To"] == "<urn:uuid:1>"
    assert re.search("Server: x", made.where("page_id = 1 and warc_type = 'metadata'").first()["block"])
