"""Locations as Spark names them, opened from Python tasks."""

from __future__ import annotations

import pytest

from harvestline.sources.storage import filesystem, pyarrow_uri


@pytest.mark.parametrize(
    "location,expected",
    [
        ("s3a://bucket/raw", "s3://bucket/raw"),
        ("S3N://bucket/raw", "s3://bucket/raw"),
        ("file:/tmp/run/x", "file:///tmp/run/x"),
        ("file:///tmp/run/x", "file:///tmp/run/x"),
        ("/tmp/run/x", "file:///tmp/run/x"),
        ("gs://bucket/raw", "gs://bucket/raw"),
    ],
)
def test_pyarrow_uri(location, expected):
    assert pyarrow_uri(location) == expected


def test_local_locations_open(scratch_dir):
    handle, path = filesystem(f"file:{scratch_dir}/")
    assert path == scratch_dir
    handle.create_dir(f"{path}/a", recursive=True)
    with handle.open_output_stream(f"{path}/a/b.bin") as out:
        out.write(b"x")
    assert open(f"{scratch_dir}/a/b.bin", "rb").read() == b"x"
