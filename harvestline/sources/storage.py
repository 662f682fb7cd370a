"""Opening the same storage locations from Spark and from Python tasks.

Spark names locations with Hadoop URIs (``s3a://bucket/x``, ``file:/tmp/x``
or plain paths); the Python stages that stream bytes use pyarrow's
filesystems, which spell some of them differently. ``filesystem`` takes a
location as Spark would and returns the pyarrow filesystem and path for it.
"""

from __future__ import annotations

# Hadoop's object-store schemes and the pyarrow scheme for the same store.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "file": "file"}


def pyarrow_uri(location: str) -> str:
    """The pyarrow spelling of a Spark/Hadoop location."""
    if "://" not in location:
        if location.startswith("file:"):
            return "file://" + location[len("file:"):]
        return f"file://{location}"
    scheme, rest = location.split("://", 1)
    return f"{_SCHEMES.get(scheme.lower(), scheme)}://{rest}"


def filesystem(location: str):
    """``(pyarrow filesystem, path)`` for a location as Spark names it, trailing '/' removed."""
    from pyarrow import fs as pafs

    handle, path = pafs.FileSystem.from_uri(pyarrow_uri(location))
    return handle, path.rstrip("/")
