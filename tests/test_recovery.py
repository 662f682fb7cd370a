"""Rebuilding the ledger and restoring objects, against a file-by-file reading; small cases are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import random
import re
import zipfile

import pyarrow.parquet as pq

from harvestline.plans import recovery
from harvestline.plans.landing import land_fetched_files
from harvestline.plans.ledger import ledger_current_members
from harvestline.plans.listing import build_manifest


def _rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_rebuilt_ledger_holds_what_the_bucket_holds(spark, tables):
    landed = {}
    for r in land_fetched_files(spark, tables).collect():
        landed.setdefault(r.url, []).append(r)
    stored = {r["object_key"]: r["last_modified"] for r in _rows(tables, "object_inventory")}
    taken = {r["snapshot_id"]: r["fetched_at"] for r in _rows(tables, "listing_snapshots")}
    listed = {}
    for r in build_manifest(spark, tables).collect():
        listed.setdefault(r.url, []).append((taken[r.snapshot_id], r.snapshot_id, -r.link_pos, r.display_name))
    source = {r["url"]: r["datasource"] for r in sorted(_rows(tables, "file_responses"), key=lambda r: (r["requested_at"], r["response_id"])) if r["status"] == 200 and r["body"] is not None}
    want = []
    for url, files in landed.items():
        if all(f.outcome == "identical" for f in files):
            for f in files:
                at = stored[f.object_key]
                label = max((s for s in listed.get(url, []) if s[0] <= at), key=lambda s: s[:3], default=(None,) * 4)[3]
                want.append((url, label, "inep", at.replace(tzinfo=None), f.filename, source[url]))
    got = [tuple(r) for r in recovery.rebuild_ledger(spark, tables).withColumn("downloaded_at", recovery.F.col("downloaded_at").cast("timestamp_ntz")).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and want


def test_labels_of_a_url_that_is_listed_all_the_time(spark):
    rng, start = random.Random(0), dt.datetime(2024, 1, 1)
    listings = [("u" if rng.random() < 0.9 else "v", start + dt.timedelta(hours=rng.randrange(400)), n // 3, n % 3, rng.choice([None, f"label {n}"])) for n in range(900)]
    moments = sorted({(u, start + dt.timedelta(minutes=rng.randrange(-900, 40_000))) for u in "uvw" for _ in range(60)})
    want = {}
    for url, at in moments:
        fits = [(t, s, -p, label) for u, t, s, p, label in listings if u == url and t <= at]
        want[url, at] = max(fits, key=lambda r: r[:3])[3] if fits else None
    table = spark.createDataFrame(listings, "url string, fetched_at timestamp_ntz, snapshot_id bigint, link_pos int, display_name string")
    got = recovery.labels_as_of(spark.createDataFrame(moments, "url string, at timestamp_ntz"), table).collect()
    assert {(r.url, r.at): r.display_name for r in got} == want and len(got) == len(want)


def test_missing_objects_come_back_from_the_first_fitting_file(spark, tables):
    newest = {}
    for r in sorted(_rows(tables, "file_responses"), key=lambda r: (r["requested_at"], r["response_id"])):
        if r["status"] == 200 and r["body"] is not None:
            newest[r["url"]] = r["body"]

    def fitting(url, name):
        body = newest.get(url)
        if body is None:
            return []
        if ".csv" in url:
            return [(url, None, body)] if url.rsplit("/", 1)[-1] == name else []
        try:
            archive = zipfile.ZipFile(io.BytesIO(body))
        except zipfile.BadZipFile:
            return []
        kept = [(i, e) for i, e in enumerate(archive.infolist()) if re.search(r"(?i)(^|\.)(csv|txt)$", e.filename) and e.filename.rsplit("/", 1)[-1] == name]
        return [(url, i, archive.read(e)) for i, e in kept]

    held = {r["object_key"] for r in _rows(tables, "object_inventory")}
    wanted = {}
    for r in ledger_current_members(spark, tables).collect():
        key = f"bronze/inep/{r.datasource}/{r.filename}"
        if r.datasource is not None and r.filename is not None and key not in held:
            wanted.setdefault(key, []).extend(fitting(r.url, r.filename))
    want = set()
    for key, files in wanted.items():
        url, pos, data = min(files, key=lambda f: (f[0], f[1] or 0), default=(None, None, None))
        want.add((key, url, pos, None if data is None else len(data), None if data is None else hashlib.sha256(data).hexdigest()))
    got = [tuple(r) for r in recovery.restore_missing_objects(spark, tables).collect()]
    assert set(got) == want and len(got) == len(want) and any(r[1] for r in want)


def test_only_the_missing_entry_is_unpacked(spark, scratch_dir):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for n in range(6):
            archive.writestr(f"d/{n}.csv", f"payload {n}" * 9)
    damaged = re.sub(rb"payload ([^4])", rb"pAyload \1", packed.getvalue())  # unpacking any entry but one would fail
    payloads = spark.createDataFrame([(1, "https://h/a.zip", "ds", damaged)], "response_id bigint, url string, datasource string, body binary")
    missing = spark.createDataFrame([("k/4.csv", "https://h/a.zip", "4.csv"), ("k/9.csv", "https://h/a.zip", "9.csv")], "object_key string, url string, filename string")
    got = {r.object_key: (r.member_pos, r.size) for r in recovery.restore_objects(spark, missing, payloads, scratch_dir).collect()}
    assert got == {"k/4.csv": (4, 81), "k/9.csv": (None, None)}
    assert [r.written for r in spark.read.parquet(f"{scratch_dir}/writes").collect()] == ["written"]
    assert open(f"{scratch_dir}/raw/k/4.csv").read() == "payload 4" * 9
