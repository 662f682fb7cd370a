"""Archive listing, decompression, member rules and archive profiles.

Archives are built in the tests; the byte contents are made up. The jobs
over the real tables are checked against a brute-force reading of the same
bodies with ``zipfile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from harvestline.functions.members import is_data_member, is_data_member_contains, unsafe_reason
from harvestline.functions.paths import base_name
from harvestline.operators import archives as A
from harvestline.plans import archives as AP


def make_zip(entries: list[tuple[str, bytes]], utf8_names: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in entries:
            info = zipfile.ZipInfo(name)
            if utf8_names:
                info.flag_bits |= 0x800
            zf.writestr(info, data)
    return buf.getvalue()


def _frame(spark, bodies):
    rows = [(i, f"https://h.example/{i}.zip", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, url string, body binary")


@pytest.mark.parametrize(
    "member,ext_rule,contains_rule,base",
    [
        ("d/A.CSV", True, False, "A.CSV"),
        ("d/r.txt", True, False, "r.txt"),
        ("d/a.csv.bak", False, True, "a.csv.bak"),
        ("v1.csv/r.pdf", False, True, "r.pdf"),
        ("d/x.pdf", False, False, "x.pdf"),
        ("d/in.zip", False, False, "in.zip"),
        ("d/", False, False, ""),
        ("csv", True, False, "csv"),
        ("d/csv", False, False, "csv"),
        ("__MACOSX/d/._A.CSV", True, False, "._A.CSV"),
    ],
)
def test_member_rules(spark, member, ext_rule, contains_rule, base):
    df = spark.createDataFrame([(member,)], "m string")
    row = df.select(
        is_data_member(F.col("m")).alias("e"), is_data_member_contains(F.col("m")).alias("c"), base_name(F.col("m")).alias("b")
    ).first()
    assert (row.e, row.c, row.b) == (ext_rule, contains_rule, base)


@pytest.mark.parametrize(
    "member,reason",
    [
        ("../../escape.csv", "traversal"),
        ("/etc/x.csv", "absolute"),
        ("\\x.csv", "absolute"),
        ("C:x.csv", "absolute"),
        ("d/..", "traversal"),
        ("d/.", "bad_name"),
        ("__MACOSX/d/a.csv", "resource_fork"),
        ("d/._a.csv", "resource_fork"),
        ("d/a.csv", None),
    ],
)
def test_unsafe_reason(spark, member, reason):
    df = spark.createDataFrame([(member,)], "m string")
    assert df.select(unsafe_reason(F.col("m")).alias("r")).first().r == reason


def test_listing_and_explode_round_trip(spark):
    latin = "código;nome\r\nçá;1\r\n".encode("latin-1")  # made-up CSV bytes, Latin-1 with CRLF
    nested = make_zip([("inner.csv", b"x")])
    good = make_zip([("d/", b""), ("d/a.csv", latin), ("d/in.zip", nested), ("d/x.pdf", b"%PDF")])
    names = make_zip([("relatório.txt", b"r")], utf8_names=True)
    truncated = good[: len(good) // 2]
    html = b"<!DOCTYPE html><html>error</html>"
    df = _frame(spark, [good, names, truncated, html, b""])

    listing = {(r.response_id, r.member_pos): r for r in A.list_members(df).collect()}
    assert [listing[(0, i)].member for i in range(4)] == ["d/", "d/a.csv", "d/in.zip", "d/x.pdf"]
    assert listing[(0, 1)].size == len(latin)
    assert listing[(1, 0)].member == "relatório.txt"
    for rid in (2, 3, 4):
        row = listing[(rid, None)]
        assert row.member is None and row.size is None and row.error

    exploded = {(r.response_id, r.member_pos): r for r in A.explode_archives(df).collect()}
    assert exploded[(0, 0)].content == b""
    assert exploded[(0, 1)].content == latin
    assert exploded[(0, 2)].content == nested
    assert exploded[(2, None)].content is None and exploded[(2, None)].error


def test_damaged_entry_gets_error(spark):
    body = bytearray(make_zip([("a.csv", b"hello world, hello world, hello world")]))
    # Flip a byte inside the compressed data: the listing still reads, the CRC check fails.
    body[40] ^= 0xFF
    df = _frame(spark, [bytes(body)])
    row = A.explode_archives(df).first()
    assert row.member == "a.csv"
    assert row.content is None and row.error


def test_digests_only_kept_positions(spark):
    body = make_zip([("a.csv", b"1"), ("b.pdf", b"2"), ("c.txt", b"3")])
    df = _frame(spark, [body]).withColumn("keep", F.array(F.lit(0), F.lit(2)))
    rows = A.member_digests(df, keep_positions="keep").orderBy("member_pos").collect()
    assert [(r.member_pos, r.sha256) for r in rows] == [
        (0, hashlib.sha256(b"1").hexdigest()),
        (2, hashlib.sha256(b"3").hexdigest()),
    ]


def _brute_listing(tables_dir):
    table = pq.read_table(os.path.join(tables_dir, "file_responses.parquet"), columns=["response_id", "url", "status", "body"])
    rows = []
    for r in table.to_pylist():
        if r["status"] != 200 or r["body"] is None:
            continue
        url = r["url"]
        fmt = "csv" if ".csv" in url else "zip" if ".zip" in url else "unsupported"
        if fmt != "zip":
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["body"]))
            for pos, info in enumerate(zf.infolist()):
                rows.append((r["response_id"], url, pos, info.filename, info.file_size, False))
        except zipfile.BadZipFile:
            rows.append((r["response_id"], url, None, None, None, True))
    return rows


def test_list_members_matches_zipfile(spark, tables):
    expected = sorted(_brute_listing(tables), key=repr)
    got = sorted(
        ((r.response_id, r.url, r.member_pos, r.member, r.size, r.error is not None) for r in AP.list_members(spark, tables).collect()),
        key=repr,
    )
    assert got == expected
    assert len(got) > 0


def test_archive_profiles_match_listing(spark, tables):
    listing = [r for r in _brute_listing(tables) if not r[5]]
    kept = [r for r in listing if r[3].lower().split(".")[-1] in ("csv", "txt")]
    stats = {r.response_id: r for r in AP.archive_member_stats(spark, tables).collect()}
    assert set(stats) == {r[0] for r in listing}
    for rid, st in stats.items():
        mine = [r for r in listing if r[0] == rid]
        mine_kept = [r for r in kept if r[0] == rid]
        assert st.n_entries == len(mine)
        assert st.n_folders == sum(1 for r in mine if r[3].endswith("/"))
        assert st.n_kept == len(mine_kept)
        assert st.total_size == sum(r[4] for r in mine)
        assert st.kept_size == sum(r[4] for r in mine_kept)
    firsts = {r.response_id: r.member_pos for r in AP.first_member(spark, tables).collect()}
    expected_first = {}
    for r in kept:
        expected_first[r[0]] = min(expected_first.get(r[0], r[2]), r[2])
    assert firsts == expected_first


def test_duplicate_members_match_brute_force(spark, tables):
    table = pq.read_table(os.path.join(tables, "file_responses.parquet")).to_pylist()
    newest = {}
    for r in table:
        if r["status"] == 200 and r["body"] is not None:
            key = (r["requested_at"], r["response_id"])
            if r["url"] not in newest or key > newest[r["url"]][0]:
                newest[r["url"]] = (key, r)
    groups: dict[str, set] = {}
    for _, r in newest.values():
        url = r["url"]
        if ".csv" in url or ".zip" not in url:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["body"]))
        except zipfile.BadZipFile:
            continue
        for info in zf.infolist():
            if info.filename.lower().split(".")[-1] in ("csv", "txt"):
                groups.setdefault(hashlib.sha256(zf.read(info)).hexdigest(), set()).add(url)
    expected = {h: len(u) for h, u in groups.items() if len(u) >= 2}
    got = {r.sha256: r.n_urls for r in AP.duplicate_members(spark, tables).collect()}
    assert got == expected


def test_top_k_ranks_are_dense_and_ordered(spark, sf001):
    rows = AP.largest_members(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    sizes = [r["size"] for r in rows]
    assert sizes == sorted(sizes, reverse=True)
    top = AP.top_archives_by_size(spark, sf001).orderBy("rank").collect()
    assert len(top) == min(20, len(top)) and [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_approx_member_quantiles_rank_error(spark, sf001):
    listing = [r for r in _brute_listing(sf001) if not r[5]]
    table = pq.read_table(os.path.join(sf001, "file_responses.parquet"), columns=["response_id", "datasource"]).to_pylist()
    ds_of = {r["response_id"]: r["datasource"] for r in table}
    sizes: dict[str, list[int]] = {}
    for r in listing:
        if r[3].lower().split(".")[-1] in ("csv", "txt"):
            sizes.setdefault(ds_of[r[0]], []).append(r[4])
    for row in AP.approx_member_size_quantiles(spark, sf001).collect():
        values = sorted(sizes[row.datasource])
        n = len(values)
        assert row.n == n and row.max_size == values[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_directory_tail_lists_like_the_whole_body(spark):
    many = make_zip([(f"d/{i:05d}.csv", b"x" * (i % 7)) for i in range(300)])
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.csv", b"a")
        zf.comment = b"a comment keeps the whole body"
    commented = buf.getvalue()
    nested = make_zip([("inner.csv", b"x")])
    outer = make_zip([("d/", b""), ("d/in.zip", nested), ("d/b.txt", b"b" * 5000)])
    bodies = [many, commented, outer, outer[: len(outer) // 2], outer[:-1], b"PK\x05\x06" + b"\x00" * 18, b"x"]
    df = _frame(spark, bodies)
    sent = [len(r.t) for r in df.select(A.directory_tail(F.col("body")).alias("t")).orderBy("response_id").collect()]
    assert sent[0] < len(many) and sent[1] == len(commented)
    got = sorted(
        ((r.response_id, r.member_pos, r.member, r.size, r.error is None) for r in A.list_members(df).collect()), key=repr
    )
    expected = []
    for rid, body in enumerate(bodies):
        try:
            zf = A.open_archive(io.BytesIO(body))
            expected += [(rid, pos, info.filename, info.file_size, True) for pos, info in enumerate(zf.infolist())]
        except zipfile.BadZipFile:
            expected.append((rid, None, None, None, False))
    assert got == sorted(expected, key=repr)


def test_bytes_around_an_archive_do_no_harm_but_a_cut_off_one_is_refused(spark):
    files = [("2020/a.csv", b"a;b\n1;2\n" * 50), ("b.txt", b"b" * 300)]
    plain = make_zip(files)
    inner = make_zip([("inner.csv", b"x" * 40)])
    outer = make_zip([("first.csv", b"1" * 90), ("stored.zip", inner), ("last.csv", b"3" * 90)])
    within = outer.index(inner) + len(inner)
    bodies = [plain + b"\n", b"#!/bin/unpack\n" + plain, b"stub" + plain + b"\r\n", inner + plain]
    cut = [outer[:within], outer[: within + 60], b"stub" + outer[:within], plain[:-30], b"stub"]
    df = _frame(spark, bodies + cut)
    listed = {}
    for r in A.list_members(df).collect():
        listed.setdefault(r.response_id, []).append((r.member_pos, r.member, r.error is None))
    want = [(pos, name, True) for pos, (name, _) in enumerate(files)]
    assert [sorted(listed[i]) for i in range(len(bodies))] == [want] * len(bodies)
    assert [listed[len(bodies) + i] for i in range(len(cut))] == [[(None, None, False)]] * len(cut)
    digests = {(r.response_id, r.member_pos): r.sha256 for r in A.member_digests(df).collect()}
    assert all(digests[i, pos] == hashlib.sha256(data).hexdigest() for i in range(len(bodies)) for pos, (_, data) in enumerate(files))
