"""Streaming ingestion over several arrivals; the site and its pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from harvestline import schemas
from harvestline.sources.ledger_store import read_ledger_rows
from harvestline.sources.transport import Response
from harvestline.streaming.jobs import ingest_stream

H = "https://files.example"


class Site:
    """Answers every URL with its own text."""

    def __call__(self, url, sink):
        sink.write(url.encode())
        return Response(200, url, len(url), hashlib.sha256(url.encode()).hexdigest())


class Lost(Site):
    def __call__(self, url, sink):
        raise MemoryError("the run is lost")


def _stream(spark, folder):
    def arrive(*captures):
        rows = [
            (n, page, "ds", "https://list.example", 200, "".join(f'<a href="{H}/{u}">{label}</a>\n' for u, label in links), dt.datetime(2026, 1, day), None)
            for n, page, day, links in captures
        ]
        spark.createDataFrame(rows, schemas.LISTING_SNAPSHOTS).coalesce(1).write.mode("append").parquet(f"{folder}/pages")

    def run(transport=Site()):
        return ingest_stream(
            spark, f"{folder}/pages", f"{folder}/ledger", f"{folder}/raw", f"{folder}/runs", f"{folder}/checkpoint", transport, retry_delay=0
        )

    labels = lambda: sorted((r.url.removeprefix(f"{H}/"), r.display_name) for r in read_ledger_rows(spark, f"{folder}/ledger").collect())
    return arrive, run, labels


def test_late_capture_does_not_bring_back_an_old_label(spark, scratch_dir):
    arrive, run, labels = _stream(spark, scratch_dir)
    arrive((5, 1, 10, [("a.csv", "new")]), (6, 2, 3, [("b.csv", "B")]))
    run()
    arrive((7, 1, 4, [("a.csv", "old"), ("gone.csv", "G")]), (8, 2, 9, [("b.csv", "B"), ("c.csv", "C")]))
    run()
    arrive((9, 1, 5, [("a.csv", "older still")]))
    run()
    assert labels() == [("a.csv", "new"), ("b.csv", "B"), ("c.csv", "C")]


def test_interrupted_batch_is_run_again_and_finished_ones_are_not(spark, scratch_dir):
    arrive, run, labels = _stream(spark, scratch_dir)
    arrive((1, 1, 1, [("a.csv", "A")]))
    with pytest.raises(Exception):
        run(Lost())
    assert run().where("outcome = 'landed'").count() == 1
    assert run().count() == 1  # nothing arrived since
    assert labels() == [("a.csv", "A")]


def test_arrivals_without_rows(spark, scratch_dir):
    arrive, run, labels = _stream(spark, scratch_dir)
    arrive()
    assert run().count() == 0
    arrive((1, 1, 1, [("a.csv", "A")]))
    assert run().count() == 1 and labels() == [("a.csv", "A")]
