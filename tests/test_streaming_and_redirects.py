"""Streams stopped and restarted end where one batch run ends; redirect chains.

Stream inputs are the sf0.01 tables split into files in arrival order; the
redirect URLs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from harvestline.operators import redirects as RD
from harvestline.operators.ledger import current_rows
from harvestline.operators.snapshots import latest_snapshot_per_page
from harvestline.sources.tables import Tables
from harvestline.streaming import jobs as J


def _split(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, inbox, upto):
    """Move the first ``upto`` parts' files into the stream's input folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_latest_snapshots_stream_restarts(spark, sf001, scratch_dir):
    snaps = Tables(spark, sf001).listing_snapshots
    parts = _split(snaps, "snapshot_id", os.path.join(scratch_dir, "parts"), 4)
    inbox, table, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ckpt"))
    _feed(parts, inbox, 2)
    J.latest_snapshots_stream(spark, inbox, table, ckpt, max_files_per_trigger=1)
    _feed(parts, inbox, 4)
    got = J.latest_snapshots_stream(spark, inbox, table, ckpt, max_files_per_trigger=1)
    again = J.latest_snapshots_stream(spark, inbox, table, ckpt, max_files_per_trigger=1)
    expected = sorted(tuple(r) for r in latest_snapshot_per_page(snaps).collect())
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_ledger_stream_in_any_order(spark, sf001, scratch_dir):
    ledger = Tables(spark, sf001).download_ledger
    # Arrival order follows a hash, not time, so older records often arrive after newer ones.
    shuffled = ledger.withColumn("__k", F.xxhash64("url", "filename", "downloaded_at"))
    parts = _split(shuffled, "__k", os.path.join(scratch_dir, "parts"), 3)
    inbox, table, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ckpt"))
    for upto in (1, 3):
        _feed(parts, inbox, upto)
        got = J.ledger_current_stream(spark, inbox, table, ckpt, max_files_per_trigger=1)
    expected = sorted(map(repr, (tuple(r) for r in current_rows(ledger).collect())))
    assert sorted(map(repr, (tuple(r) for r in got.select(*ledger.columns).collect()))) == expected


def test_new_links_emitted_once_across_restarts(spark, sf001, scratch_dir):
    snaps = Tables(spark, sf001).listing_snapshots
    parts = _split(snaps, "snapshot_id", os.path.join(scratch_dir, "parts"), 3)
    inbox, out, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "out", "ckpt"))
    _feed(parts, inbox, 1)
    J.new_links_stream(spark, inbox, out, ckpt, max_files_per_trigger=1)
    _feed(parts, inbox, 3)
    got = J.new_links_stream(spark, inbox, out, ckpt, max_files_per_trigger=1).collect()
    urls = [r.url for r in got]
    assert len(urls) == len(set(urls)) > 0
    firsts = {r.url: r.first_snapshot_id for r in got}
    from harvestline.operators import discovery as D

    manifest = D.build_manifest(D.saved_pages(snaps, allow_empty=False))
    expected = {r.url: r.s for r in manifest.groupBy("url").agg(F.min("snapshot_id").alias("s")).collect()}
    assert firsts == expected


def test_status_counts_stream_does_not_double_count(spark, sf001, scratch_dir):
    responses = Tables(spark, sf001).file_responses
    parts = _split(responses, "response_id", os.path.join(scratch_dir, "parts"), 3)
    inbox, table, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ckpt"))
    for upto in (2, 3, 3):
        _feed(parts, inbox, upto)
        got = J.status_counts_stream(spark, inbox, table, ckpt, max_files_per_trigger=2)
    expected = sorted(map(repr, (tuple(r) for r in responses.groupBy("datasource", "status").count().collect())))
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == expected


REDIRECTS = "url string, status int, location string, requested_at timestamp, response_id long"


def test_redirect_chains_and_loops(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("https://a.example/1", 301, "https://a.example/2", t, 1),
        ("https://a.example/2", 302, "/3", t, 2),
        ("https://a.example/3", 200, None, t, 3),
        ("https://a.example/x", 307, "https://a.example/y", t, 4),
        ("https://a.example/y", 307, "https://a.example/x", t, 5),
        ("https://a.example/into", 301, "https://a.example/x", t, 6),
        ("https://a.example/self", 301, "https://a.example/self", t, 7),
        ("https://a.example/old", 301, "https://a.example/gone", t, 8),
        ("https://a.example/old", 200, None, t + dt.timedelta(days=1), 9),
        ("https://a.example/old", 301, "https://a.example/3", t - dt.timedelta(days=1), 10),
    ]
    responses = spark.createDataFrame(rows, REDIRECTS)
    got = {r.url: (r.final_url, r.hops, r.loop) for r in RD.redirect_resolution(responses).collect()}
    assert got == {
        "https://a.example/1": ("https://a.example/3", 2, False),
        "https://a.example/2": ("https://a.example/3", 1, False),
        "https://a.example/x": (None, None, True),
        "https://a.example/y": (None, None, True),
        "https://a.example/into": (None, None, True),
        "https://a.example/self": (None, None, True),
        "https://a.example/old": ("https://a.example/gone", 1, False),
    }
    loops = {r.url: (r.cycle_len, r.cycle_urls) for r in RD.redirect_loops(responses).collect()}
    assert loops == {
        "https://a.example/x": (2, ["https://a.example/x", "https://a.example/y"]),
        "https://a.example/y": (2, ["https://a.example/x", "https://a.example/y"]),
        "https://a.example/self": (1, ["https://a.example/self"]),
    }


def test_long_chain_resolves(spark):
    t = dt.datetime(2024, 1, 1)
    n = 40
    rows = [(f"https://c.example/{i}", 301, f"https://c.example/{i + 1}", t, i) for i in range(n)]
    got = {r.url: (r.final_url, r.hops) for r in RD.redirect_resolution(spark.createDataFrame(rows, REDIRECTS)).collect()}
    assert got["https://c.example/0"] == (f"https://c.example/{n}", n)
    assert got[f"https://c.example/{n - 1}"] == (f"https://c.example/{n}", 1)


def test_streams_compact_their_increments(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(J, "COMPACT_EVERY", 2)
    ledger = Tables(spark, sf001).download_ledger
    shuffled = ledger.withColumn("__k", F.xxhash64("url", "filename", "downloaded_at"))
    parts = _split(shuffled, "__k", os.path.join(scratch_dir, "parts"), 6)
    inbox, table, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ckpt"))
    _feed(parts, inbox, 6)
    got = J.ledger_current_stream(spark, inbox, table, ckpt, max_files_per_trigger=1)
    assert any(n.endswith("-full") for n in os.listdir(os.path.join(table, "_commits")))
    expected = sorted(map(repr, (tuple(r) for r in current_rows(ledger).collect())))
    assert sorted(map(repr, (tuple(r) for r in got.select(*ledger.columns).collect()))) == expected

    snaps = Tables(spark, sf001).listing_snapshots
    sparts = _split(snaps, "snapshot_id", os.path.join(scratch_dir, "sparts"), 6)
    sinbox, out, sckpt = (os.path.join(scratch_dir, n) for n in ("sinbox", "out", "sckpt"))
    _feed(sparts, sinbox, 6)
    links = J.new_links_stream(spark, sinbox, out, sckpt, max_files_per_trigger=1).collect()
    assert any(n.endswith("-full") for n in os.listdir(os.path.join(out, "_commits")))
    urls = [r.url for r in links]
    assert len(urls) == len(set(urls)) > 0
    from harvestline.operators import discovery as D

    manifest = D.build_manifest(D.saved_pages(snaps, allow_empty=False))
    expected_first = {r.url: r.s for r in manifest.groupBy("url").agg(F.min("snapshot_id").alias("s")).collect()}
    assert {r.url: r.first_snapshot_id for r in links} == expected_first
