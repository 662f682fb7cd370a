"""Records of delimited files against a reader that goes through a file byte by byte; file contents are made up for the tests."""

from __future__ import annotations

import io
import random
import zipfile
from functools import partial

import pyarrow.parquet as pq
import pytest

from harvestline.operators import records as RC
from harvestline.operators.common import checked_broadcast
from harvestline.plans import records as P
from harvestline.plans.records import load_data_files, load_records


def _records(data: bytes) -> list[list[str]]:
    """All records of a file, one character at a time."""
    text, records, fields, value, state, i = data.decode("latin-1"), [], [], "", "start", 0
    while i <= len(text):
        c = text[i] if i < len(text) else None
        if state == "quoted" and c is not None:
            if c == '"' and text[i + 1:i + 2] == '"':
                value, i = value + c, i + 1
            elif c == '"':
                state = "plain"
            else:
                value += c
        elif state == "start" and c == '"':
            state = "quoted"
        elif c == ";":
            fields, value, state = [*fields, value], "", "start"
        elif c in ("\n", None) or text[i:i + 2] == "\r\n":
            blank = not fields and not value and state == "start"
            if not blank:
                records.append([*fields, value])
            fields, value, state = [], "", "start"
            i += c == "\r"
        else:
            value, state = value + c, "plain"
        i += 1
    return records


def _expected(payloads) -> list[tuple]:
    rows = []
    for url, body in payloads:
        if ".csv" in url:
            files = [(None, body)]
        else:
            try:
                archive = zipfile.ZipFile(io.BytesIO(body))
            except zipfile.BadZipFile:
                continue
            files = [(i, archive.read(e)) for i, e in enumerate(archive.infolist()) if e.filename.rsplit(".", 1)[-1].lower() in ("csv", "txt")]
        for pos, data in files:
            if data[:4] in (b"PK\x03\x04", b"PK\x05\x06") or data.lstrip().lower().startswith((b"<!doctype html", b"<html")):
                continue
            names, *records = _records(data) or [[]]
            rows += [(url, pos, n, names, r) for n, r in enumerate(records) if len(r) == len(names) >= 2]
    return sorted(rows, key=repr)


def _random_file(seed: int) -> bytes:
    rng = random.Random(seed)
    piece = lambda: rng.choice(['a', 'b;c', '"x"', '"x;\n\r\ny"', '"say ""so"""', '""', '', 'q"q', '"t"tail', '\r', 'é', '"\n\n\n"'])
    lines = [";".join(piece() for _ in range(rng.choice([3, 3, 3, 2]))) + rng.choice(["\n", "\r\n", "\n\n"]) for _ in range(60)]
    return ("h1;h2;h3\r\n" + "".join(lines) + rng.choice(["", "end;of;file", 'open;"quote;\nleft'])).encode("latin-1")


@pytest.mark.parametrize("chunk_bytes", [7, 300, 1 << 20])
def test_records_do_not_depend_on_where_files_are_cut(spark, scratch_dir, chunk_bytes):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, data in (("a.csv", _random_file(1)), ("b.pdf", b"x;y\n1;2"), ("c.TXT", _random_file(2)), ("d.csv", b" \n" * 90 + b"<HTML>;\n;")):
            archive.writestr(name, data)
    files = [("https://h/a.zip", packed.getvalue()), ("https://h/cut.zip", packed.getvalue()[:200]), ("https://h/none.csv", b""), ("https://h/one.csv", b"x\n1\n")]
    files += [(f"https://h/{n}.csv", _random_file(n)) for n in range(3, 9)]
    payloads = spark.createDataFrame([(n, u, "ds", b) for n, (u, b) in enumerate(files)], "response_id bigint, url string, datasource string, body binary")
    got = load_records(spark, payloads, f"{scratch_dir}/out", chunk_bytes).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _expected(files)
    skipped = {(r.url, r.member_pos) for r in spark.read.parquet(f"{scratch_dir}/out/skipped_files").collect()}
    assert skipped == {("https://h/a.zip", 3), ("https://h/cut.zip", None), ("https://h/none.csv", None), ("https://h/one.csv", None)}
    assert spark.read.parquet(f"{scratch_dir}/out/records").where("not fits").count() > 0


def test_records_of_very_many_files_are_not_sorted(spark, scratch_dir, monkeypatch):
    for module in (P, RC):  # as if there were too many files for a broadcast
        monkeypatch.setattr(module, "checked_broadcast", partial(checked_broadcast, limit_bytes=0))
    plans, write = [], P._write_by_fit
    monkeypatch.setattr(P, "_write_by_fit", lambda rows, path: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, path)))
    files = [(f"https://h/{n}.csv", _random_file(n)) for n in range(20)]
    payloads = spark.createDataFrame([(n, u, "ds", b) for n, (u, b) in enumerate(files)], "response_id bigint, url string, datasource string, body binary")
    got = load_records(spark, payloads, f"{scratch_dir}/out", 300).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _expected(files)
    assert "ShuffledHashJoin" in plans[0] and "Sort" not in plans[0]


def test_recorded_downloads_load_whole(spark, tables):
    newest = {}
    rows = pq.read_table(f"{tables}/file_responses.parquet").to_pylist()
    for r in sorted(rows, key=lambda r: (r["requested_at"], r["response_id"])):
        if r["status"] == 200 and r["body"] is not None and (".csv" in r["url"] or ".zip" in r["url"]):
            newest[r["url"]] = r["body"]
    want = _expected(newest.items())
    assert len(want) > 100
    assert sorted((tuple(r) for r in load_data_files(spark, tables).collect()), key=repr) == want
