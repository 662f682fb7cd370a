"""HTTP transports used on executors to fetch listing pages and data files.

A transport is a picklable callable ``transport(url) -> Response``. It must
follow redirects itself and stream the body into the file object it is given,
so a large download never sits whole in memory.

* ``HttpTransport`` speaks HTTP(S) with the standard library, verifies TLS by
  default and sets connect/read timeouts.
* ``DirectoryTransport`` serves recorded responses from a folder (one body
  and one small JSON header file per URL, named by the URL's SHA-256). It lets
  a run be replayed offline, or against a mirror copied into shared storage.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import ssl
import urllib.error
import urllib.parse
import urllib.request
from typing import BinaryIO, Protocol

from harvestline.sources import storage

CHUNK = 1 << 20


@dataclasses.dataclass
class Response:
    status: int | None
    final_url: str
    size: int = 0
    sha256: str | None = None
    error: str | None = None
    charset: str | None = None


class Transport(Protocol):
    def __call__(self, url: str, sink: BinaryIO) -> Response: ...


def url_digest(url: str) -> str:
    return hashlib.sha256(url.encode("utf-8")).hexdigest()


def _copy(src: BinaryIO, sink: BinaryIO) -> tuple[int, str]:
    h = hashlib.sha256()
    size = 0
    while chunk := src.read(CHUNK):
        sink.write(chunk)
        h.update(chunk)
        size += len(chunk)
    return size, h.hexdigest()


class HttpTransport:
    """GET over HTTP(S), redirects followed, TLS verified, with timeouts."""

    def __init__(self, timeout: float = 60.0, verify: bool = True, user_agent: str = "harvestline") -> None:
        self.timeout = timeout
        self.verify = verify
        self.user_agent = user_agent

    def __call__(self, url: str, sink: BinaryIO) -> Response:
        context = None if self.verify else ssl._create_unverified_context()
        request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout, context=context) as resp:
                size, digest = _copy(resp, sink)
                declared = resp.headers.get("Content-Length")
                if declared and declared.isdigit() and size < int(declared):
                    return Response(None, url, error=f"IncompleteRead: {size} of {declared} bytes")
                return Response(resp.status, resp.geturl(), size, digest, charset=resp.headers.get_content_charset())
        except urllib.error.HTTPError as err:
            return Response(err.code, url, error=f"{err.code} {err.reason}")
        except Exception as err:
            return Response(None, url, error=f"{type(err).__name__}: {err}")


class DirectoryTransport:
    """Serve recorded responses from ``root``.

    For a URL with digest ``d`` the folder holds ``d.json`` (``{"status": int,
    "location": str|null, "error": str|null, "charset": str|null}``) and, for a response with a
    body, ``d.body``. Redirects (3xx with a location) are followed up to
    ``max_redirects`` hops, as an HTTP client would. Paths are opened through
    pyarrow, so ``root`` may be any location Spark could name (see ``storage``).
    """

    def __init__(self, root: str, max_redirects: int = 10) -> None:
        self.root = root.rstrip("/")
        self.max_redirects = max_redirects

    def __call__(self, url: str, sink: BinaryIO) -> Response:
        from pyarrow import fs as pafs

        filesystem, base = storage.filesystem(self.root)
        current = url
        seen = set()
        for _ in range(self.max_redirects + 1):
            digest = url_digest(current)
            head_path = f"{base}/{digest}.json"
            if filesystem.get_file_info(head_path).type != pafs.FileType.File:
                return Response(404, current, error="404 Not Found")
            with filesystem.open_input_stream(head_path) as fh:
                head = json.loads(fh.read().decode("utf-8"))
            status, location = head.get("status"), head.get("location")
            if status in (301, 302, 303, 307, 308) and location:
                if current in seen:
                    return Response(status, current, error="redirect loop")
                seen.add(current)
                current = urllib.parse.urljoin(current, location)
                continue
            if status != 200:
                return Response(status, current, error=head.get("error") or f"{status}")
            with filesystem.open_input_stream(f"{base}/{digest}.body") as fh:
                size, sha = _copy(fh, sink)
            return Response(200, current, size, sha, charset=head.get("charset"))
        return Response(None, current, error="too many redirects")
