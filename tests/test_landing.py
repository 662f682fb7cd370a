"""Landing jobs against a plain-Python reading of the same recorded downloads."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq

from harvestline.plans import landing as LP
from harvestline.plans import ledger as LG
from harvestline.sources.tables import Tables


def _newest(tables_dir):
    newest = {}
    for r in pq.read_table(os.path.join(tables_dir, "file_responses.parquet")).to_pylist():
        if r["status"] == 200 and r["body"] is not None:
            key = (r["requested_at"], r["response_id"])
            if r["url"] not in newest or key > newest[r["url"]][0]:
                newest[r["url"]] = (key, r)
    return [r for _, r in newest.values()]


def _candidates(tables_dir):
    """(url, member_pos, filename, object_key, size, sha256, error) per object a run would land."""
    out = []
    for r in _newest(tables_dir):
        url, body, ds = r["url"], r["body"], r["datasource"]
        if ".csv" in url:
            name = url.rsplit("/", 1)[-1]
            out.append((url, None, name, f"bronze/inep/{ds}/{name}", len(body), hashlib.sha256(body).hexdigest(), False))
        elif ".zip" in url:
            try:
                zf = zipfile.ZipFile(io.BytesIO(body))
            except zipfile.BadZipFile:
                out.append((url, None, None, None, None, None, True))
                continue
            for pos, info in enumerate(zf.infolist()):
                if info.filename.lower().split(".")[-1] in ("csv", "txt"):
                    data = zf.read(info)
                    name = info.filename.rsplit("/", 1)[-1]
                    out.append((url, pos, name, f"bronze/inep/{ds}/{name}", len(data), hashlib.sha256(data).hexdigest(), False))
    return out


def _inventory(tables_dir):
    return {r["object_key"]: r["sha256"] for r in pq.read_table(os.path.join(tables_dir, "object_inventory.parquet")).to_pylist()}


def _outcomes(tables_dir, overwrite):
    cands = _candidates(tables_dir)
    inv = _inventory(tables_dir)
    claims = defaultdict(list)
    for c in cands:
        if not c[6]:
            claims[c[3]].append((c[0], -1 if c[1] is None else c[1]))
    result = {}
    for c in cands:
        url, pos, _, key, _, sha, err = c
        if err:
            result[(url, pos)] = "error"
            continue
        ranked = sorted(claims[key])
        winner = ranked[-1] if overwrite else ranked[0]
        if winner != (url, -1 if pos is None else pos):
            result[(url, pos)] = "collision"
        elif key in inv and inv[key] == sha:
            result[(url, pos)] = "identical"
        elif key in inv:
            result[(url, pos)] = "replaced" if overwrite else "conflict"
        else:
            result[(url, pos)] = "new"
    return result


def test_land_fetched_files_outcomes(spark, tables):
    got = {(r.url, r.member_pos): r.outcome for r in LP.land_fetched_files(spark, tables).collect()}
    assert got == _outcomes(tables, overwrite=False)
    assert {"new", "identical", "collision"} <= set(got.values())


def test_land_objects_outcomes(spark, tables):
    got = {(r.url, r.member_pos): r.outcome for r in LP.land_objects(spark, tables).collect()}
    expected = {k: v for k, v in _outcomes(tables, overwrite=True).items() if v != "error"}
    assert got == expected


def test_key_collisions(spark, tables):
    claims = defaultdict(list)
    for c in _candidates(tables):
        if not c[6]:
            claims[c[3]].append(c)
    expected = {}
    for key, rows in claims.items():
        if len(rows) < 2:
            continue
        ordered = sorted(rows, key=lambda c: (c[0], -1 if c[1] is None else c[1]))
        same = len({c[5] for c in rows}) == 1
        for rank, c in enumerate(ordered, 1):
            expected[(key, c[0], c[1])] = (len(rows), rank, same)
    got = {(r.object_key, r.url, r.member_pos): (r.n_claims, r["rank"], r.same_bytes) for r in LP.key_collisions(spark, tables).collect()}
    assert got == expected


def test_written_bytes_equal_source(spark, tables, scratch_dir):
    t = Tables(spark, tables)
    stored = LP.land(spark, LP.newest_payloads(spark, tables), t.object_inventory, scratch_dir)
    written = [r for r in stored.collect() if r.outcome == "new"]
    assert written
    for r in written:
        with open(os.path.join(scratch_dir, "raw", r.object_key), "rb") as fh:
            data = fh.read()
        assert len(data) == r.size and hashlib.sha256(data).hexdigest() == r.sha256
    leftovers = [n for _, _, files in os.walk(os.path.join(scratch_dir, "raw")) for n in files if n.endswith(".part")]
    assert leftovers == []


def test_record_landings_only_complete_urls(spark, tables):
    outcomes = _outcomes(tables, overwrite=False)
    by_url = defaultdict(list)
    for (url, _), outcome in outcomes.items():
        by_url[url].append(outcome)
    complete = {u for u, kinds in by_url.items() if all(k in ("new", "identical") for k in kinds)}
    items = {r.url: r for r in LG.work_items(spark, tables).collect()}
    expected = sorted(
        (url, items[url].display_name, name, items[url].datasource)
        for url, pos, name, *_ in _candidates(tables)
        if url in complete and url in items
    )
    got = sorted((r.url, r.display_name, r.filename, r.datasource) for r in LP.record_landings(spark, tables).collect())
    assert got == expected


def test_stale_objects(spark, tables):
    served = {}
    for url, pos, name, key, size, sha, err in sorted(_candidates(tables), key=lambda c: (c[0], -1 if c[1] is None else c[1])):
        if not err and (url, name) not in served:
            served[(url, name)] = sha
    inv = _inventory(tables)
    expected = set()
    for r in LG.ledger_current_members(spark, tables).collect():
        if None in (r.source, r.datasource, r.filename):
            continue
        key = f"bronze/{r.source}/{r.datasource}/{r.filename}"
        sha = served.get((r.url, r.filename))
        if sha is not None and inv.get(key) is not None and inv[key] != sha:
            expected.add((r.url, r.filename))
    got = {(r.url, r.filename) for r in LP.stale_objects(spark, tables).collect()}
    assert got == expected and got
