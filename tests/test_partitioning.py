"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvestline.operators import discovery as D
from harvestline.operators import ledger as LG
from harvestline.operators import responses as R
from harvestline.operators.common import materialize
from harvestline.sources.tables import Tables


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_same_result_for_any_partitioning(spark, sf001, parts):
    t = Tables(spark, sf001)
    snaps, ledger, responses = t.listing_snapshots, t.download_ledger, t.file_responses
    base = (
        _rows(LG.pending_links(D.discover_files(snaps)[0], LG.current_rows(ledger))),
        _rows(LG.label_changes(ledger)),
        _rows(R.failing_urls(responses)),
    )
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        split = (
            _rows(LG.pending_links(D.discover_files(snaps.repartition(parts))[0], LG.current_rows(ledger.repartition(parts)))),
            _rows(LG.label_changes(ledger.repartition(parts, "datasource"))),
            _rows(R.failing_urls(responses.repartition(parts))),
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert split == base


def test_rank_in_groups_splits_a_hot_group(spark):
    from pyspark.sql import functions as F

    from harvestline.operators.common import rank_in_groups

    # One group holds most rows, including exact copies; others are small.
    rows = [("hot", i % 50) for i in range(3000)] + [("cold", i) for i in range(7)] + [(None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "k string, v int").withColumn("id", F.monotonically_increasing_id())
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        ranked = rank_in_groups(df, ["k"], [F.col("v").asc(), F.col("id")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_key = {}
    for r in ranked:
        by_key.setdefault(r.k, []).append((r["rank"], r.v))
    for k, got in by_key.items():
        got.sort()
        assert [g[0] for g in got] == list(range(1, len(got) + 1))
        assert [g[1] for g in got] == sorted(g[1] for g in got)
    assert len(by_key["hot"]) == 3000 and len(by_key[None]) == 2


def test_label_segments_of_a_hot_url_are_found_in_several_ranges(spark):
    import datetime as dt

    labels = ["2020", "2020", None, "2021", "2021", "2021"]  # runs of equal labels, some across range borders
    start = dt.datetime(2024, 1, 1)
    rows = [("hot", labels[i // 40 % 6], start + dt.timedelta(minutes=i)) for i in range(2000)]
    rows += [(u, "a", start) for u in ("cold", None)] * 2
    ledger = spark.createDataFrame(rows, "url string, display_name string, downloaded_at timestamp")
    assert LG.label_pieces(ledger).where("url = 'hot'").select("part").distinct().count() > 4

    want = []
    for i, (_, label, at) in enumerate(rows[:2000]):
        if i and rows[i - 1][1] == label:
            want[-1][-1] += 1
        else:
            want.append(["hot", len(want) + 1, label, at, 1])
    got = LG.label_changes(ledger).select("url", "seq", "display_name", "from_at", "n_rows").collect()
    assert sorted(([*r] for r in got if r.url == "hot"), key=lambda r: r[1]) == want
    assert sorted(([*r] for r in got if r.url != "hot"), key=str) == sorted([["cold", 1, "a", start, 2], [None, 1, "a", start, 2]], key=str)


def test_shuffle_files_are_removed_once_a_step_is_stored(spark):
    def shuffle_files() -> int:
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("/shuffle_")

    before = shuffle_files()
    stored = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert {r["k"]: r["count"] for r in stored.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
    assert shuffle_files() <= before
