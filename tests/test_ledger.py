"""The ledger: skip check, merge, current view, storage and properties.

URLs, labels and file names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestline.operators import ledger as LG
from harvestline.schemas import LEDGER, LEDGER_INCOMING
from harvestline.sources.ledger_store import VersionedTable, append_ledger, read_ledger_rows

T0 = dt.datetime(2024, 1, 1)
MANIFEST = "url string, display_name string, datasource string, page_id long, link_pos int"


def ledger_df(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def row(url, label, filename, ts=T0, ds="ds", source="inep"):
    return (url, label, source, ts, filename, ds)


def test_skip_check_cases(spark):
    current = LG.current_rows(ledger_df(spark, [row("u1", "2020", "a.csv"), row("u3", None, "c.csv")]))
    manifest = spark.createDataFrame(
        [
            ("u1", "2020", "other_ds", 0, 0),
            ("u1", "2020 revised", "ds", 0, 1),
            ("u2", "2020", "ds", 0, 2),
            ("u3", None, "ds", 0, 3),
        ],
        MANIFEST,
    )
    pending = {r.link_pos for r in LG.pending_links(manifest, current).collect()}
    skipped = {r.link_pos for r in LG.skipped_links(manifest, current).collect()}
    assert pending == {1, 2}
    assert skipped == {0, 3}
    relabelled = LG.relabelled_links(manifest, current).collect()
    assert [(r.link_pos, r.recorded_label) for r in relabelled] == [(1, "2020")]


def test_missing_ledger_reads_empty_and_unreadable_fails(spark, scratch_dir):
    assert read_ledger_rows(spark, os.path.join(scratch_dir, "absent")).count() == 0
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet")  # deliberately corrupt file, made up for the test
    with pytest.raises(Exception):
        read_ledger_rows(spark, broken).collect()


def test_append_creates_then_appends(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ledger")
    append_ledger(ledger_df(spark, [row("u1", "x", "a.csv")]), path)
    append_ledger(ledger_df(spark, [row("u1", "x", "a.csv"), row("u2", "y", "b.csv")]), path)
    assert read_ledger_rows(spark, path).count() == 3


def test_upsert_cases(spark):
    target = ledger_df(spark, [row("u1", "2020", "a.csv")])
    incoming = spark.createDataFrame(
        [row("u1", "new", "b.csv") + (0,)],
        LEDGER_INCOMING,
    )
    merged = {r.url: r for r in LG.upsert_ledger(target, incoming).collect()}
    assert merged["u1"].filename == "b.csv" and merged["u1"].display_name == "new"

    two = spark.createDataFrame([row("u2", "x", "p.csv") + (0,), row("u2", "x", "q.csv") + (1,)], LEDGER_INCOMING)
    merged = {r.url: r for r in LG.upsert_ledger(target, two).collect()}
    assert set(merged) == {"u1", "u2"} and merged["u2"].filename == "q.csv"

    both = LG.upsert_ledger(target, two, keys=("url", "filename")).collect()
    assert sorted((r.url, r.filename) for r in both) == [("u1", "a.csv"), ("u2", "p.csv"), ("u2", "q.csv")]


def test_current_row_order_and_ties(spark):
    rows = [
        row("u", "b", "f1", ts=None),
        row("u", "a", "f2", ts=T0),
        row("u", "a", "f3", ts=T0),
        row("u", None, "f3", ts=T0),
    ]
    cur = LG.current_rows(ledger_df(spark, rows)).collect()
    assert [(r.display_name, r.filename) for r in cur] == [("a", "f3")]


def test_versioned_table_publishes_whole_versions(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    assert table.read().count() == 0
    table.publish(LG.conform(ledger_df(spark, [row("u1", "x", "a.csv")])))
    first = table.current_path()
    table.publish(LG.conform(LG.upsert_ledger(table.read(), ledger_df(spark, [row("u2", "y", "b.csv")]))))
    assert table.versions() == [1, 2]
    assert read_ledger_rows(spark, first).count() == 1
    assert table.read().count() == 2
    again = table.publish(ledger_df(spark, [row("u9", "z", "z.csv")]), version=2)
    assert again == table.current_path() and table.read().count() == 2


def test_label_changes_segments(spark):
    rows = [
        row("u", "A", "f", ts=dt.datetime(2024, 1, 1)),
        row("u", "A", "g", ts=dt.datetime(2024, 1, 1)),
        row("u", "B", "f", ts=dt.datetime(2024, 2, 1)),
        row("u", None, "f", ts=dt.datetime(2024, 3, 1)),
        row("u", "A", "f", ts=dt.datetime(2024, 4, 1)),
        row("u", "A", "f", ts=None),
    ]
    got = LG.label_changes(ledger_df(spark, rows)).orderBy("seq").collect()
    assert [(r.seq, r.display_name, r.n_rows) for r in got] == [(1, "A", 2), (2, "B", 1), (3, None, 1), (4, "A", 1)]


def test_validate_incoming_flags_k_minus_one_copies(spark):
    datasources = spark.createDataFrame([("ds",)], "datasource string")
    rows = [row("u", "x", "a.csv") + (0,)] * 3 + [row("u", "x", None) + (0,), row("u", "x", "b.csv") + (-1,)]
    checked = LG.validate_incoming(spark.createDataFrame(rows, LEDGER_INCOMING), datasources).collect()
    reasons = sorted(r.reason or "" for r in checked)
    assert reasons == ["", "bad_member_pos", "duplicate", "duplicate", "null_field"]


def test_approx_distinct_within_five_percent(spark, sf001):
    from harvestline.plans import ledger as LP

    exact = {
        r.datasource: r.n
        for r in LP.stored_ledger(spark, sf001).groupBy("datasource").agg(F.countDistinct("url").alias("n")).collect()
    }
    approx = {r.datasource: r.n_urls for r in LP.approx_distinct_urls(spark, sf001).collect()}
    assert set(approx) == set(exact) | ({None} if None in approx else set())
    for ds, n in exact.items():
        assert abs(approx[ds] - n) <= 0.05 * n


urls = st.sampled_from(["u1", "u2", "u3"])
labels = st.one_of(st.none(), st.sampled_from(["a", "b"]))
files = st.sampled_from(["f1", "f2"])
times = st.sampled_from([dt.datetime(2024, m, 1) for m in (1, 2, 3)])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(urls, labels, files, times), max_size=6),
    st.lists(st.tuples(urls, labels, files, times, st.integers(0, 3)), min_size=1, max_size=6),
)
def test_upsert_is_idempotent_and_equals_row_by_row_merge(spark, target_rows, incoming_rows):
    target = ledger_df(spark, [row(u, lab, f, ts=t) for u, lab, f, t in target_rows])
    incoming_list = [row(u, lab, f, ts=t) + (p,) for u, lab, f, t, p in incoming_rows]
    incoming = spark.createDataFrame(incoming_list, LEDGER_INCOMING)
    once = LG.upsert_ledger(target, incoming)
    twice = LG.upsert_ledger(once, incoming)
    def as_set(df):
        return sorted(tuple(r) for r in df.collect())

    assert as_set(once) == as_set(twice)
    # Row by row, in the order that makes the reduced source win.
    by_url = {}
    for r in sorted(incoming_list, key=lambda r: (r[6], r[3], r[4], r[1] or "", r[5], r[2])):
        by_url[r[0]] = r
    state = {r.url: tuple(r) for r in LG.current_rows(target).collect()}
    for url, r in by_url.items():
        state[url] = r[:6]
    assert sorted(map(repr, (tuple(r) for r in once.collect()))) == sorted(map(repr, state.values()))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(urls, labels), max_size=8),
    st.lists(st.tuples(urls, labels, files, times), max_size=6),
)
def test_pending_and_skipped_partition_the_manifest(spark, links, ledger_rows):
    manifest = spark.createDataFrame([(u, lab, "ds", 0, i) for i, (u, lab) in enumerate(links)], MANIFEST)
    current = LG.current_rows(ledger_df(spark, [row(u, lab, f, ts=t) for u, lab, f, t in ledger_rows]))
    pending = {r.link_pos for r in LG.pending_links(manifest, current).collect()}
    skipped = {r.link_pos for r in LG.skipped_links(manifest, current).collect()}
    assert pending | skipped == set(range(len(links)))
    assert not pending & skipped


def test_writer_lock(spark, scratch_dir):
    from harvestline.sources.ledger_store import WriterBusy

    root = os.path.join(scratch_dir, "locked")
    os.makedirs(root)
    lock = os.path.join(root, "_writer.lock")
    open(lock, "w").close()
    table = VersionedTable(spark, root)
    with pytest.raises(WriterBusy, match="minutes ago"):
        table.publish(ledger_df(spark, [row("u1", "x", "a.csv")]))
    assert os.path.exists(lock) and table.versions() == []
    os.remove(lock)
    table.publish(ledger_df(spark, [row("u1", "x", "a.csv")]))
    assert table.read().count() == 1 and not os.path.exists(lock)
