"""Archive reports against a plain-Python reading of the same bodies."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq

from harvestline.plans import archives as AP
from harvestline.plans import responses as RP


def _responses(tables):
    return pq.read_table(os.path.join(tables, "file_responses.parquet")).to_pylist()


def _zip_rows(tables):
    out = []
    for r in _responses(tables):
        url = r["url"]
        if r["status"] == 200 and r["body"] is not None and ".csv" not in url and ".zip" in url:
            out.append(r)
    return out


def _entries(tables):
    """{response_id: [ZipInfo, ...]} for readable archives, and the set of unreadable ids."""
    readable, broken = {}, set()
    for r in _zip_rows(tables):
        try:
            readable[r["response_id"]] = (r, zipfile.ZipFile(io.BytesIO(r["body"])).infolist())
        except zipfile.BadZipFile:
            broken.add(r["response_id"])
    return readable, broken


def _kept(name, rule="extension"):
    return name.lower().split(".")[-1] in ("csv", "txt") if rule == "extension" else ".csv" in name


def test_member_filters_and_base_names(spark, tables):
    readable, _ = _entries(tables)
    for rule, job in (("extension", AP.data_members), ("contains", AP.data_members_contains)):
        expected = {(rid, pos, i.filename) for rid, (_, infos) in readable.items() for pos, i in enumerate(infos) if _kept(i.filename, rule)}
        assert {(r.response_id, r.member_pos, r.member) for r in job(spark, tables).collect()} == expected
    names = {(rid, pos, i.filename.rsplit("/", 1)[-1]) for rid, (_, infos) in readable.items() for pos, i in enumerate(infos)}
    assert {(r.response_id, r.member_pos, r.basename) for r in AP.base_name_of_members(spark, tables).collect()} == names


def test_empty_and_corrupt_archives(spark, tables):
    readable, broken = _entries(tables)
    empty = {(rid, r["url"], len(infos)) for rid, (r, infos) in readable.items() if not any(_kept(i.filename) for i in infos)}
    assert {(r.response_id, r.url, r.n_entries) for r in AP.empty_archives(spark, tables).collect()} == empty
    bodies = {r["response_id"]: r for r in _zip_rows(tables)}
    corrupt = {
        (rid, bodies[rid]["url"], len(bodies[rid]["body"]), "damaged" if bodies[rid]["body"][:4] in (b"PK\x03\x04", b"PK\x05\x06") else "not_zip")
        for rid in broken
    }
    got = {(r.response_id, r.url, r.size, r.reason) for r in AP.corrupt_payloads(spark, tables).collect()}
    assert got == corrupt


def test_extension_counts_and_unsafe_paths(spark, tables):
    readable, _ = _entries(tables)
    counts = defaultdict(lambda: [0, set(), 0])
    unsafe = set()
    for rid, (_, infos) in readable.items():
        for pos, i in enumerate(infos):
            name = i.filename
            if name.endswith("/"):
                continue
            base = name.rsplit("/", 1)[-1]
            ext = base.rsplit(".", 1)[-1].lower() if "." in base else ""
            c = counts[ext]
            c[0] += 1
            c[1].add(rid)
            c[2] += i.file_size
            pieces = name.split("/")
            if ".." in pieces:
                reason = "traversal"
            elif name.startswith(("/", "\\")) or (len(name) > 1 and name[0].isascii() and name[0].isalpha() and name[1] == ":"):
                reason = "absolute"
            elif pieces[-1] in ("", ".", ".."):
                reason = "bad_name"
            elif "__MACOSX" in pieces or pieces[-1].startswith("._"):
                reason = "resource_fork"
            else:
                continue
            unsafe.add((rid, pos, name, pieces[-1], reason))
    expected = {ext: (c[0], len(c[1]), c[2]) for ext, c in counts.items()}
    got = {r.ext: (r.n_members, r.n_archives, r.total_size) for r in AP.member_extension_counts(spark, tables).collect()}
    assert got == expected
    got_unsafe = {(r.response_id, r.member_pos, r.member, r.basename, r.reason) for r in AP.unsafe_member_paths(spark, tables).collect()}
    assert got_unsafe == unsafe and got_unsafe


def _newest_readable(tables):
    newest = {}
    for r in _responses(tables):
        if r["status"] == 200 and r["body"] is not None:
            key = (r["requested_at"], r["response_id"])
            if r["url"] not in newest or key > newest[r["url"]][0]:
                newest[r["url"]] = (key, r)
    out = {}
    for _, r in newest.values():
        url = r["url"]
        if ".csv" in url or ".zip" not in url:
            continue
        try:
            out[url] = zipfile.ZipFile(io.BytesIO(r["body"])).infolist()
        except zipfile.BadZipFile:
            pass
    return out


def test_top_archives_and_largest_members(spark, tables):
    newest = _newest_readable(tables)
    sizes = sorted(((-sum(i.file_size for i in infos), url, len(infos)) for url, infos in newest.items()))[:20]
    expected = [(rank, url, -neg, n) for rank, (neg, url, n) in enumerate(sizes, 1)]
    got = [(r["rank"], r.url, r.total_size, r.n_entries) for r in AP.top_archives_by_size(spark, tables).orderBy("rank").collect()]
    assert got == expected
    members = sorted(
        (-i.file_size, url, pos, i.filename) for url, infos in newest.items() for pos, i in enumerate(infos) if _kept(i.filename)
    )[:50]
    expected = [(rank, url, pos, name, -neg) for rank, (neg, url, pos, name) in enumerate(members, 1)]
    got = [(r["rank"], r.url, r.member_pos, r.member, r.size) for r in AP.largest_members(spark, tables).orderBy("rank").collect()]
    assert got == expected


def test_explode_archives_bytes(spark, tables):
    expected = {}
    for r in _zip_rows(tables):
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["body"]))
        except zipfile.BadZipFile:
            expected[(r["response_id"], None)] = None
            continue
        for pos, info in enumerate(zf.infolist()):
            expected[(r["response_id"], pos)] = hashlib.sha256(zf.read(info)).hexdigest()
    got = {
        (r.response_id, r.member_pos): None if r.content is None else hashlib.sha256(r.content).hexdigest()
        for r in AP.explode_archives(spark, tables).collect()
    }
    assert got == expected


def test_latency_quantiles_rank_error(spark, tables):
    by_host = defaultdict(list)
    for r in _responses(tables):
        if r["status"] == 200:
            host = r["url"].split("://", 1)[1].split("/", 1)[0].lower()
            by_host[host].append(r["elapsed_ms"])
    rows = RP.approx_fetch_latency_quantiles(spark, tables).collect()
    assert {r.host for r in rows} == set(by_host)
    for row in rows:
        values = sorted(by_host[row.host])
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n
