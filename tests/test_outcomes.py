"""The report of how work items end, against a link-by-link reading of the recorded downloads."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow.parquet as pq

from harvestline.plans.ledger import read_ledger, work_items
from harvestline.plans.outcomes import ingest_outcomes


def _answer(url, newest):
    seen = set()
    while url in newest and url not in seen:
        seen.add(url)
        r = newest[url]
        if r["status"] in (301, 302, 303, 307, 308) and r["location"]:
            url = r["location"] if "://" in r["location"] else "/".join(url.split("/")[:3]) + r["location"]
        else:
            return r["body"] if r["status"] == 200 else None
    return None


def _files(url, body):
    """Names and digests of what a download yields; None if it cannot be read."""
    if ".csv" in url:
        return [(url.rsplit("/", 1)[-1], hashlib.sha256(body).hexdigest())]
    try:
        archive = zipfile.ZipFile(io.BytesIO(body))
    except zipfile.BadZipFile:
        return None
    kept = [i for i in archive.infolist() if i.filename.rsplit(".", 1)[-1].lower() in ("csv", "txt")]
    return [(i.filename.rsplit("/", 1)[-1], hashlib.sha256(archive.read(i)).hexdigest()) for i in kept]


def test_outcomes_match_a_link_by_link_reading(spark, tables):
    rows = lambda name: pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    newest = {r["url"]: r for r in sorted(rows("file_responses"), key=lambda r: (r["requested_at"], r["response_id"]))}
    recorded = {(r.url, r.display_name) for r in read_ledger(spark, tables).collect()}
    stored = {r["object_key"]: r["sha256"] for r in rows("object_inventory")}
    want, files, claims = {}, {}, {}
    for item in sorted(work_items(spark, tables).collect(), key=lambda r: r.url):
        supported = ".csv" in item.url or ".zip" in item.url
        if (item.url, item.display_name) in recorded or not supported:
            want[item.url] = ("skipped" if (item.url, item.display_name) in recorded else "unsupported", 0)
            continue
        body = _answer(item.url, newest)
        if body is None:
            want[item.url] = ("fetch_failed", 3)
            continue
        found = _files(item.url, body)
        files[item.url] = None if found is None else [(f"bronze/inep/{item.datasource}/{n}", n_th, d) for n_th, (n, d) in enumerate(found)]
        for key, place, _ in files[item.url] or []:
            claims.setdefault(key, (item.url, place))
    for url, found in files.items():
        good = found is not None and all(claims[k] == (url, n) and stored.get(k, d) == d for k, n, d in found)
        want[url] = ("empty" if found == [] else "landed" if good else "not_landed", 1)
    report = ingest_outcomes(spark, tables).collect()
    assert {r.url: (r.outcome, r.attempts) for r in report} == want and len(report) == len(want)
    assert all((r.reason is not None) == (r.outcome in ("unsupported", "fetch_failed", "not_landed")) for r in report)
    assert len({outcome for outcome, _ in want.values()}) >= 4
