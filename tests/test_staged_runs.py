"""Runs that fetch their own listing pages, large downloads, queues and interrupted tasks; sites are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import json
import os
import time
import zipfile

import pytest

from harvestline.operators import fetch as FT
from harvestline.operators import staged as ST
from harvestline.plans.ingest import ingest_datasources
from harvestline.plans.landing import land
from harvestline.schemas import OBJECT_INVENTORY
from harvestline.sources.ledger_store import read_ledger_rows
from harvestline.sources.transport import Response

H = "https://files.example"
FILES = "response_id bigint, url string, datasource string, path string, size bigint, sha256 string"


def _zip(*entries: tuple[str, bytes]) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, data in entries:
            archive.writestr(name, data)
    return packed.getvalue()


class Logged:
    """Answers from a dictionary and notes every request's URL, start and end in a folder."""

    def __init__(self, answers: dict, log: str, seconds: float = 0.0, fail_on: str | None = None):
        self.answers, self.log, self.seconds, self.fail_on = answers, log, seconds, fail_on
        os.makedirs(log, exist_ok=True)

    def __call__(self, url, sink):
        begin = time.time()
        if url == self.fail_on and not self.requests(url):
            self._note(url, begin)
            raise MemoryError("the task is lost")
        time.sleep(self.seconds)
        status, body, charset = self.answers.get(url, (404, b"", None))
        sink.write(body)
        self._note(url, begin)
        return Response(status, url, len(body), hashlib.sha256(body).hexdigest(), None if status == 200 else str(status), charset)

    def _note(self, url, begin):
        with open(f"{self.log}/{time.time_ns()}-{os.getpid()}", "w") as out:
            json.dump([url, begin, time.time()], out)

    def requests(self, url=None):
        found = [json.load(open(f"{self.log}/{name}")) for name in os.listdir(self.log)]
        return [r for r in found if url in (None, r[0])]


def test_run_from_datasources_lands_files_of_all_and_downloads_one_at_a_time(spark, scratch_dir):
    archive = _zip(("2021/a.csv", b"1"), ("notes.pdf", b"p"), ("b.TXT", b"2"))
    damaged = _zip(("c.csv", b"intact" * 9), ("d.csv", b"payload" * 9)).replace(b"payload", b"pAyload", 1)
    page = lambda *links: "".join(f'<a href="{H}/{u}">{label}</a>\n' for u, label in links)
    answers = {
        "https://list.example/one": (200, page(("x.zip", "Educação"), ("y.csv", "Y"), ("gone.csv", "G"), ("bad.zip", "B")).encode("latin-1"), None),
        "https://list.example/two": (200, page(("z.csv", "é"), ("y.csv", "again"), ("w.csv", "W")).encode(), "utf-8"),
        "https://list.example/off": (200, page(("off.csv", "Off")).encode(), "utf-8"),
        f"{H}/x.zip": (200, b"stub" + archive + b"\n", None), f"{H}/y.csv": (200, b"y;1", None), f"{H}/z.csv": (200, b"", None),
        f"{H}/w.csv": (200, b"w", None), f"{H}/bad.zip": (200, damaged, None), f"{H}/off.csv": (200, b"off", None),
    }
    transport = Logged(answers, f"{scratch_dir}/log", seconds=0.2)
    sources = spark.createDataFrame(
        [(d, "https://list.example/", d != "off", None, None) for d in ("one", "two", "off", "none")],
        "datasource string, base_url string, enabled boolean, publisher string, added_at timestamp",
    )
    run = lambda n: ingest_datasources(
        spark, sources, f"{scratch_dir}/ledger", f"{scratch_dir}/raw", f"{scratch_dir}/run{n}", transport, retry_delay=0
    ).collect()
    got = sorted(tuple(r) for r in run(1))
    row = lambda url, label, source, name, data: (
        f"{H}/{url}", label, source, name, f"bronze/inep/{source}/{name}", len(data), hashlib.sha256(data).hexdigest()
    )
    assert got == sorted([
        row("x.zip", "Educação", "one", "a.csv", b"1"), row("x.zip", "Educação", "one", "b.TXT", b"2"), row("y.csv", "Y", "one", "y.csv", b"y;1"),
        row("z.csv", "é", "two", "z.csv", b""), row("w.csv", "W", "two", "w.csv", b"w"),
    ])
    assert open(f"{scratch_dir}/raw/bronze/inep/one/a.csv", "rb").read() == b"1"
    assert not os.path.exists(f"{scratch_dir}/raw/bronze/inep/one/c.csv")
    outcomes = {r.url: r.outcome for r in spark.read.parquet(f"{scratch_dir}/run1/report").collect()}
    assert (outcomes[f"{H}/gone.csv"], outcomes[f"{H}/bad.zip"], outcomes[f"{H}/x.zip"]) == ("fetch_failed", "not_landed", "landed")
    assert [r.datasource for r in spark.read.parquet(f"{scratch_dir}/run1/discovery/failed_pages").collect()] == ["none"]

    for source, names in {"one": ("x.zip", "y.csv", "gone.csv", "bad.zip"), "two": ("z.csv", "w.csv")}.items():
        times = sorted(r[1:] for r in transport.requests() if r[0].removeprefix(f"{H}/") in names)
        assert len(times) == len(names) and all(end <= begin for (_, end), (begin, _) in zip(times, times[1:])), source
    assert run(2) == []
    assert read_ledger_rows(spark, f"{scratch_dir}/ledger").count() == 5


def test_large_staged_archive_lands_piece_by_piece(spark, scratch_dir):
    block = os.urandom(1 << 20)
    path, sizes = f"{scratch_dir}/staged.body", {"a/big.csv": 2100, "b/small.csv": 3, "c/other.bin": 1}
    digests = {}
    with zipfile.ZipFile(path, "w") as archive:
        for name, blocks in sizes.items():
            digest = hashlib.sha256()
            with archive.open(name, "w", force_zip64=True) as entry:
                for _ in range(blocks):
                    entry.write(block)
                    digest.update(block)
            digests[name] = digest.hexdigest()
    assert os.path.getsize(path) > 1 << 31
    staged = spark.createDataFrame([(1, f"{H}/all.zip", "ds", path, os.path.getsize(path), "unused")], FILES)
    done = land(spark, staged, spark.createDataFrame([], OBJECT_INVENTORY), f"{scratch_dir}/run", raw_root=f"{scratch_dir}/raw").collect()
    assert sorted((r.filename, r.size, r.sha256, r.outcome) for r in done) == [
        ("big.csv", 2100 << 20, digests["a/big.csv"], "new"), ("small.csv", 3 << 20, digests["b/small.csv"], "new")
    ]
    assert os.path.getsize(f"{scratch_dir}/raw/bronze/inep/ds/big.csv") == 2100 << 20
    tasks = ST._shared_out(ST.staged_members(staged)).selectExpr("spark_partition_id() as task", "member").collect()
    assert len({r.task for r in tasks}) == 2


def test_task_that_starts_again_requests_only_what_is_missing(spark, scratch_dir):
    urls = [f"{H}/{i}.csv" for i in range(10)]
    transport = Logged({u: (200, u.encode(), None) for u in urls}, f"{scratch_dir}/log", fail_on=urls[9])
    schema = FT._schema(spark.createDataFrame([("u",)], "url string"), FT.FILE_FIELDS)
    import pyarrow as pa

    task = FT._file_fetcher(schema, f"{scratch_dir}/staging", transport, 2, 0)
    batch = pa.RecordBatch.from_pydict({"url": urls})
    with pytest.raises(MemoryError):
        list(task(iter([batch])))
    with open(f"{scratch_dir}/staging/{FT.url_digest(urls[3])}.body", "wb") as out:
        out.write(b"cut off")
    rows = [r for part in task(iter([batch])) for r in part.to_pylist()]
    assert [r["sha256"] for r in rows] == [hashlib.sha256(u.encode()).hexdigest() for u in urls]
    assert {u: len(transport.requests(u)) for u in urls} == {u: 2 if u in (urls[3], urls[9]) else 1 for u in urls}


def test_failed_download_waits_while_others_go_on():
    asked = []

    def fetch(row):
        asked.append(row["url"])
        return Response(503 if row["url"] == "a" else 200, row["url"])

    done = [(row["url"], r.status, n) for row, r, n in FT._in_turn([{"url": u} for u in "abc"], fetch, 2, 0.2)]
    assert asked == ["a", "b", "c", "a", "a"] and done == [("b", 200, 1), ("c", 200, 1), ("a", 503, 3)]
