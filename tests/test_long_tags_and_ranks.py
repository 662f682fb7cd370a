"""Very long tags, ranks over many rows, cut-off downloads and declared encodings."""

from __future__ import annotations

import io
from email.message import Message

from pyspark.sql import functions as F

from harvestline.functions import html as H
from harvestline.operators.common import rank_in_groups
from harvestline.operators.fetch import _decoded
from harvestline.sources import transport as T


def test_tag_of_100_000_characters(spark):
    page = f"<p><a data-x={'y' * 100_000} title='a>b' href=\"https://a.example/f.zip\">Label</a></p>"
    found = spark.createDataFrame([(page,)], "html string").select(F.explode(H.anchors(F.col("html"))).alias("a"))
    assert found.select(H.href(F.col("a"))).first()[0] == "https://a.example/f.zip"


def test_ranks_agree_with_row_number_on_many_rows(spark):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 1000)).alias("k"),
        F.xxhash64("id").alias("v"), "id",
    )
    ranked = rank_in_groups(rows, ["k"], ["v", "id"])
    ranked.createOrReplaceTempView("ranked")
    wrong = spark.sql(
        "select count(*), count_if(rank <> r) from (select *, row_number() over (partition by k order by v, id) r from ranked)"
    ).first()
    assert tuple(wrong) == (400_000, 0)


class _Answer(io.BytesIO):
    """A made-up HTTP answer."""

    status = 200

    def __init__(self, body: bytes, headers: dict[str, str]) -> None:
        super().__init__(body)
        self.headers = Message()
        for name, value in headers.items():
            self.headers[name] = value

    def geturl(self) -> str:
        return "https://a.example/f"


def test_cut_off_download_is_a_transport_error(monkeypatch):
    monkeypatch.setattr(T.urllib.request, "urlopen", lambda *a, **k: _Answer(b"abc", {"Content-Length": "100"}))
    assert T.HttpTransport()("https://a.example/f", io.BytesIO()).status is None


def test_pages_are_decoded_as_declared(monkeypatch):
    answer = {"Content-Length": "4", "Content-Type": "text/html; charset=ISO-8859-1"}
    monkeypatch.setattr(T.urllib.request, "urlopen", lambda *a, **k: _Answer("Ação".encode("latin-1"), answer))
    sink = io.BytesIO()
    got = T.HttpTransport()("https://a.example/f", sink)
    assert (got.status, _decoded(sink.getvalue(), got.charset)) == (200, "Ação")
    assert _decoded("é".encode(), "no-such-charset") == "é"
