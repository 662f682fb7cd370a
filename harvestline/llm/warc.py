"""Derived WARC records: what was captured, described in metadata and converted to plain text.

Each captured response gives a ``metadata`` record, which keeps the source's
headers and the digest of its payload, and a ``conversion`` record with the
page's text. Both refer to the response's record and name each other, so a
reader can go from a text back to the capture. Record ids are computed from
the response, not drawn at random: a task that runs again after a lost
executor writes the same records.
"""

from __future__ import annotations

import html
import re
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.texts import per_text

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)[^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
# Elements that do not end the line they stand in.
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img input kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_BLANKS = re.compile(r"[^\S\n]+")
_BREAKS = re.compile(r" ?\n[ \n]*")


def plain_text(page: str) -> str:
    """The text of an HTML page, one line per block element, without scripts, styles and comments."""
    cut = _MARKUP.sub(lambda m: "" if (m[3] or "").lower() in _INLINE else "\n" if m[3] else " ", page.replace("\n", " "))
    return _BREAKS.sub("\n", _BLANKS.sub(" ", html.unescape(cut))).strip()


def _urn(*parts: Column | str) -> Column:
    """A record id that depends only on ``parts``, in the form of a UUID."""
    digest = F.sha2(F.concat_ws("\x1f", *[F.lit(p) if isinstance(p, str) else p for p in parts]), 256)
    cut = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-8"), cut[2], F.lit("-8"), cut[3], F.lit("-"), cut[4])


def _digest(text: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(text.cast("binary"), 256))


def derive_records(
    responses: DataFrame,
    key: str,
    uri: str,
    payload: str,
    record_id: str | None = None,
    headers: str | None = None,
    made_at: datetime | None = None,
) -> DataFrame:
    """Metadata and conversion records of captured HTML responses, one row per record.

    ``key``, ``uri``, ``payload``, ``record_id`` and ``headers`` name the
    columns of ``responses`` with an identifier to carry along, the page's
    address, its HTML, the WARC record id of the response and its HTTP header
    lines. Without a record id (or where it is NULL) one is computed from
    address and payload. Returns ``key``, ``warc_type``, ``record_id``,
    ``refers_to``, ``concurrent_to``, ``target_uri``, ``warc_date``,
    ``content_type``, ``payload_digest`` (of the response), ``block_digest``,
    ``content_length`` and ``block``.

    A response with NULL payload has a metadata record only; an empty page
    converts to an empty text. Repeated rows give repeated records with equal
    ids; an empty table gives an empty result.
    """
    made_at = (made_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    null = F.lit(None).cast("string")
    given = F.col(record_id) if record_id else null
    rows = responses.select(
        F.col(key).alias("key"),
        F.col(uri).alias("uri"),
        F.coalesce(given, _urn("response", F.coalesce(F.col(uri), F.lit("")), F.coalesce(F.col(payload), F.lit("")))).alias("source"),
        (F.regexp_replace(F.col(headers), "\r?\n", "\r\n") if headers else null).alias("headers"),
        _digest(F.col(payload)).alias("digest"),
        F.col(payload).alias("text"),
    )

    def prepare():
        return lambda part: {"plain": pa.array([plain_text(t) for t in part.column("text").to_pylist()], pa.string())}

    rows = per_text(rows, "plain string", prepare, keep=("key", "uri", "source", "headers", "digest"))
    described = F.concat_ws(
        "\r\n",
        F.concat(F.lit("source-payload-digest: "), "digest"),
        F.concat(F.lit("source-headers:\r\n "), F.regexp_replace(F.rtrim("headers"), "\r\n(?=.)", "\r\n ")),
        F.lit(""),
    )
    made = {"metadata": (described, "application/warc-fields"), "conversion": (F.col("plain"), "text/plain; charset=utf-8")}
    ids = {kind: _urn(kind, F.col("source")) for kind in made}
    records = [
        F.struct(
            F.lit(kind).alias("warc_type"),
            ids[kind].alias("record_id"),
            F.col("source").alias("refers_to"),
            F.when(F.col("digest").isNotNull(), ids["conversion" if kind == "metadata" else "metadata"]).alias("concurrent_to"),
            F.col("uri").alias("target_uri"),
            F.lit(made_at.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("warc_date"),
            F.lit(media).alias("content_type"),
            F.col("digest").alias("payload_digest"),
            _digest(block).alias("block_digest"),
            F.octet_length(block).cast("bigint").alias("content_length"),
            block.alias("block"),
        )
        for kind, (block, media) in made.items()
    ]
    each = rows.select("key", F.inline(F.array(*records)))
    return each.where("warc_type = 'metadata' or payload_digest is not null").withColumnRenamed("key", key)


def record_bytes() -> Column:
    """A row of ``derive_records`` as a WARC 1.1 record; records in a row make a WARC file."""
    fields = {
        "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to", "WARC-Target-URI": "target_uri", "WARC-Date": "warc_date",
        "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length",
    }
    bracketed = {"record_id", "refers_to", "concurrent_to"}
    value = lambda c: F.concat(F.lit("<"), c, F.lit(">")) if c in bracketed else F.col(c).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), value(column)) for name, column in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), F.lit("")), "block", F.lit("\r\n\r\n")).cast("binary")
