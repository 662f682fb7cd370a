"""Whole ingestion runs against recorded responses: reruns, relabels, failures.

Every host, page, label and file below is made up for the tests; responses
are served from a folder by ``DirectoryTransport``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import json
import os
import zipfile

import pytest

from harvestline.plans.ingest import ingest
from harvestline.schemas import OBJECT_INVENTORY
from harvestline.sources.ledger_store import read_ledger_rows
from harvestline.sources.transport import DirectoryTransport, Response, url_digest

H = "https://files.example"
SNAPSHOTS = "snapshot_id long, page_id long, datasource string, url string, status int, html string, fetched_at timestamp, error string"


def zip_bytes(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


class Site:
    """A folder of recorded responses plus the run folders of one scenario."""

    def __init__(self, root):
        self.root = root
        self.served = os.path.join(root, "served")
        os.makedirs(self.served)
        self.ledger = os.path.join(root, "ledger")
        self.raw = os.path.join(root, "raw")
        self.runs = 0

    def serve(self, url, status=200, body=None, location=None):
        d = url_digest(url)
        with open(os.path.join(self.served, f"{d}.json"), "w") as fh:
            json.dump({"status": status, "location": location, "error": None if status == 200 else f"{status}"}, fh)
        if body is not None:
            with open(os.path.join(self.served, f"{d}.body"), "wb") as fh:
                fh.write(body)

    def run(self, spark, links, transport=None, **options):
        html = "".join(f'<a href="{u}">{label}</a>\n' for u, label in links)
        snaps = spark.createDataFrame(
            [(self.runs + 1, 1, "ds", "https://list.example/ds", 200, html, dt.datetime(2026, 1, 1) + dt.timedelta(days=self.runs), None)],
            SNAPSHOTS,
        )
        self.runs += 1
        report = ingest(
            spark,
            snaps,
            self.ledger,
            self.raw,
            os.path.join(self.root, f"run{self.runs}"),
            transport or DirectoryTransport(self.served),
            run_ts=dt.datetime(2026, 1, 1) + dt.timedelta(days=self.runs),
            retry_delay=0,
            **options,
        )
        return {r.url: r for r in report.collect()}

    def ledger_rows(self, spark):
        return sorted((r.url, r.display_name, r.filename) for r in read_ledger_rows(spark, self.ledger).collect())

    def landed(self, name):
        path = os.path.join(self.raw, "bronze", "inep", "ds", name)
        return open(path, "rb").read() if os.path.exists(path) else None


@pytest.fixture()
def site(scratch_dir):
    return Site(scratch_dir)


def test_rerun_lands_nothing_new(spark, site):
    site.serve(f"{H}/a.csv", body=b"x;y\r\n1;2\r\n")
    site.serve(f"{H}/b.zip", body=zip_bytes([("d/b.csv", b"b"), ("d/b.txt", b"t"), ("d/b.pdf", b"p")]))
    links = [(f"{H}/a.csv", "A"), (f"{H}/b.zip", "B")]
    first = site.run(spark, links)
    assert {u: r.outcome for u, r in first.items()} == {f"{H}/a.csv": "landed", f"{H}/b.zip": "landed"}
    assert first[f"{H}/b.zip"].n_files == 2
    ledger = site.ledger_rows(spark)
    assert ledger == [(f"{H}/a.csv", "A", "a.csv"), (f"{H}/b.zip", "B", "b.csv"), (f"{H}/b.zip", "B", "b.txt")]
    second = site.run(spark, links)
    assert {r.outcome for r in second.values()} == {"skipped"}
    assert site.ledger_rows(spark) == ledger


def test_one_url_two_labels_is_fetched_once(spark, site):
    site.serve(f"{H}/a.csv", body=b"a")
    report = site.run(spark, [(f"{H}/a.csv", "First"), (f"{H}/a.csv", "Second")])
    assert len(report) == 1 and report[f"{H}/a.csv"].attempts == 1
    assert site.ledger_rows(spark) == [(f"{H}/a.csv", "First", "a.csv")]


def test_relabel_same_bytes_and_new_bytes(spark, site):
    site.serve(f"{H}/a.csv", body=b"v1")
    site.run(spark, [(f"{H}/a.csv", "2020")])
    same = site.run(spark, [(f"{H}/a.csv", "2020 revised")])
    assert same[f"{H}/a.csv"].outcome == "landed" and same[f"{H}/a.csv"].detail == "identical"
    site.serve(f"{H}/a.csv", body=b"v2")
    conflict = site.run(spark, [(f"{H}/a.csv", "2020 final")])
    assert conflict[f"{H}/a.csv"].outcome == "not_landed" and "conflict" in conflict[f"{H}/a.csv"].detail
    assert site.landed("a.csv") == b"v1"
    replaced = site.run(spark, [(f"{H}/a.csv", "2020 final")], on_exists="overwrite")
    assert replaced[f"{H}/a.csv"].outcome == "landed"
    assert site.landed("a.csv") == b"v2"
    labels = [r[1] for r in site.ledger_rows(spark)]
    assert sorted(labels) == ["2020", "2020 final", "2020 revised"]


def test_same_basename_in_two_folders(spark, site):
    site.serve(f"{H}/y.zip", body=zip_bytes([("2020/a.csv", b"old"), ("2021/a.csv", b"new")]))
    report = site.run(spark, [(f"{H}/y.zip", "Years")])
    assert report[f"{H}/y.zip"].outcome == "not_landed" and "collision" in report[f"{H}/y.zip"].detail
    assert site.landed("a.csv") == b"old"
    assert site.ledger_rows(spark) == []


def test_failures_do_not_stop_other_links(spark, site):
    site.serve(f"{H}/ok.csv", body=b"ok")
    site.serve(f"{H}/gone.csv", status=404)
    site.serve(f"{H}/part.zip", status=206, body=b"PK\x03\x04partial")
    site.serve(f"{H}/bad.zip", body=b"<!DOCTYPE html><html>oops</html>")  # an HTML page behind a ZIP link
    site.serve(f"{H}/pdf.zip", body=zip_bytes([("d/readme.pdf", b"%PDF")]))
    links = [(f"{H}/{n}", n) for n in ("ok.csv", "gone.csv", "part.zip", "bad.zip", "pdf.zip")]
    report = site.run(spark, links)
    got = {u.rsplit("/", 1)[1]: r.outcome for u, r in report.items()}
    assert got == {"ok.csv": "landed", "gone.csv": "fetch_failed", "part.zip": "fetch_failed", "bad.zip": "not_landed", "pdf.zip": "empty"}
    assert report[f"{H}/gone.csv"].attempts == 1
    assert [r[0] for r in site.ledger_rows(spark)] == [f"{H}/ok.csv"]


class Flaky:
    """Fails twice with a 503, then serves the recorded response."""

    def __init__(self, inner):
        self.inner = inner
        self.calls = 0

    def __call__(self, url, sink):
        self.calls += 1
        if self.calls <= 2:
            return Response(503, url, error="503 Service Unavailable")
        return self.inner(url, sink)


def test_transient_failures_are_retried(spark, site):
    site.serve(f"{H}/a.csv", body=b"a")
    report = site.run(spark, [(f"{H}/a.csv", "A")], transport=Flaky(DirectoryTransport(site.served)), parallelism=1)
    assert report[f"{H}/a.csv"].outcome == "landed" and report[f"{H}/a.csv"].attempts == 3


def test_hostile_member_lands_inside_prefix_and_bytes_survive(spark, site):
    latin = "município;matrículas\r\nSão Paulo;1\r\n".encode("latin-1")  # made-up CSV content
    site.serve(f"{H}/e.zip", body=zip_bytes([("../../x.csv", latin)]))
    site.serve(f"{H}/r.csv", status=302, location="/mirror/r.csv")
    site.serve(f"{H}/mirror/r.csv", body=latin)
    report = site.run(spark, [(f"{H}/e.zip", "E"), (f"{H}/r.csv", "R")])
    assert {r.outcome for r in report.values()} == {"landed"}
    assert hashlib.sha256(site.landed("x.csv")).digest() == hashlib.sha256(latin).digest()
    assert site.landed("r.csv") == latin
    assert not os.path.exists(os.path.join(site.root, "x.csv"))


def test_page_without_file_links(spark, site):
    report = site.run(spark, [("/relative.zip", "rel"), ("http://h.example/a.zip", "plain http")])
    assert report == {}
    assert site.ledger_rows(spark) == []


def test_fetch_pages_retries_only_transient_failures(spark, site):
    from harvestline.operators.fetch import fetch_pages

    site.serve("https://list.example/ok", body="<a href='x'>é</a>".encode("iso-8859-1"))  # no charset declared
    site.serve("https://list.example/down", status=503)
    urls = spark.createDataFrame(
        [("ok", "https://list.example/ok"), ("down", "https://list.example/down"), ("gone", "https://list.example/gone")],
        "datasource string, url string",
    )
    got = {r.datasource: r for r in fetch_pages(urls, DirectoryTransport(site.served), retry_delay=0).collect()}
    assert got["ok"].status == 200 and got["ok"].html == "<a href='x'>é</a>" and got["ok"].attempts == 1
    assert got["down"].status == 503 and got["down"].html is None and got["down"].attempts == 3
    assert got["gone"].status == 404 and got["gone"].attempts == 1


def test_overwriting_run_records_replaced_files(spark, site):
    site.serve(f"{H}/a.csv", body=b"x;y\r\n1;2\r\n")
    links = [(f"{H}/a.csv", "A")]
    site.run(spark, links)
    site.serve(f"{H}/a.csv", body=b"x;y\r\n3;4\r\n")
    held = [("bronze/inep/ds/a.csv", 10, "old", "0" * 64, dt.datetime(2026, 1, 1), "STANDARD")]
    inventory = spark.createDataFrame(held, OBJECT_INVENTORY)
    again = site.run(spark, [(f"{H}/a.csv", "A, corrected")], inventory=inventory, on_exists="overwrite")
    assert again[f"{H}/a.csv"].outcome == "landed"
    assert site.landed("a.csv") == b"x;y\r\n3;4\r\n"
    assert site.run(spark, [(f"{H}/a.csv", "A, corrected")])[f"{H}/a.csv"].outcome == "skipped"
