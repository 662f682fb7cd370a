"""Scalar rules on random strings against plain-Python statements of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestline.functions.members import extension, is_data_member, unsafe_reason
from harvestline.functions.paths import base_name, object_key, route_format, url_host

ALPHABET = st.sampled_from(list("abcXYZ./\\:_-?=&%é ") + [".csv", ".CSV", ".zip", ".txt", "..", "__MACOSX", "._", "https://", "C:"])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)


def _route(u):
    return "csv" if ".csv" in u else "zip" if ".zip" in u else "unsupported"


def _ext(m):
    base = m.rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[-1].lower() if "." in base else ""


def _unsafe(m):
    pieces = m.split("/")
    if ".." in pieces:
        return "traversal"
    if m.startswith(("/", "\\")) or (len(m) > 1 and m[0].isascii() and m[0].isalpha() and m[1] == ":"):
        return "absolute"
    if pieces[-1] in ("", ".", ".."):
        return "bad_name"
    if "__MACOSX" in pieces or pieces[-1].startswith("._"):
        return "resource_fork"
    return None


def _host(u):
    if "://" not in u:
        return None
    return u.split("://", 1)[1].split("/", 1)[0].lower()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_rules_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    v = F.col("v")
    rows = df.select(
        "v",
        route_format(v).alias("route"),
        base_name(v).alias("base"),
        is_data_member(v).alias("data"),
        extension(v).alias("ext"),
        unsafe_reason(v).alias("unsafe"),
        url_host(v).alias("host"),
        object_key(F.lit("src"), F.lit("ds"), base_name(v)).alias("key"),
    ).collect()
    for r in rows:
        s = r.v
        assert r.route == _route(s)
        assert r.base == s.rsplit("/", 1)[-1]
        assert r.data == (s.lower().split(".")[-1] in ("csv", "txt"))
        assert r.ext == _ext(s)
        assert r.unsafe == _unsafe(s)
        assert r.host == _host(s)
        assert r.key == "bronze/src/ds/" + s.rsplit("/", 1)[-1]
