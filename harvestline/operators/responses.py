"""File download responses: routing, health, retries, checksums and payload types.

``file_responses`` is the largest table in bytes (it holds the bodies), so
every operator here selects its few narrow columns first and hashes bodies
where they are scanned; bodies are never shuffled. Per-URL questions are
grouped aggregates with partial aggregation, which keeps a hot URL (a bundle
that a tenth of requests ask for) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.functions.members import body_kind
from harvestline.functions.paths import base_name, route_format, url_host
from harvestline.functions.time import utc_month_start
from harvestline.operators.common import checked_broadcast, pick_per_key



def _ok():
    """Status exactly 200 (NULL and every other status fail)."""
    return F.col("status").eqNullSafe(200)


def with_format(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the routed ``format`` of a URL column."""
    return df.withColumn("format", route_format(F.col(url_col)))


def url_formats(responses: DataFrame) -> DataFrame:
    """Each distinct requested URL with its routed format, decided before any fetch."""
    return with_format(responses.select("url").distinct())


def successful(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a body."""
    return responses.where(_ok() & F.col("body").isNotNull())


def newest_successful_ids(responses: DataFrame) -> DataFrame:
    """Per URL its newest successful response (greatest requested_at, then response_id).

    Returns ``(url, response_id)``; computed on narrow columns only.
    """
    narrow = responses.where(_ok() & F.col("body").isNotNull()).select("url", "requested_at", "response_id")
    return pick_per_key(narrow, ["url"], order=["requested_at", "response_id"], values=["response_id"])


def newest_successful(responses: DataFrame) -> DataFrame:
    """The newest successful response per URL, all columns.

    The winners are chosen on narrow columns and joined back by id. The ids
    are broadcast after a size check, so the body rows are filtered where
    they are read instead of being shuffled.
    """
    ids = checked_broadcast(newest_successful_ids(responses).select("response_id"), row_bytes=16)
    return successful(responses).join(ids, "response_id", "left_semi")


def check_status(responses: DataFrame) -> DataFrame:
    """Add ``ok``: status exactly 200."""
    return responses.withColumn("ok", _ok())


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Requests, distinct URLs and body bytes per (datasource, status); NULL status is a group."""
    return responses.groupBy("datasource", "status").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.countDistinct("url").alias("n_urls"),
        F.coalesce(F.sum(F.length("body").cast("long")), F.lit(0).cast("long")).alias("body_bytes"),
    )


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Attempts per URL: how many, how many succeeded, first success, highest attempt, latest status."""
    return responses.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(_ok(), 1)).alias("n_ok"),
        F.min(F.when(_ok(), F.col("requested_at"))).alias("first_ok_at"),
        F.max("attempt").alias("max_attempt"),
        F.max(F.struct("requested_at", "response_id", "status"))["status"].alias("last_status"),
    )


def failing_urls(responses: DataFrame) -> DataFrame:
    """URLs whose newest response is not a 200, with that failure and failures since the last success."""
    narrow = responses.select("url", "requested_at", "response_id", "status", "error")
    per_url = narrow.groupBy("url").agg(
        F.max(F.struct("requested_at", "response_id", "status", "error")).alias("__last"),
        F.max(F.when(_ok(), F.struct("requested_at", "response_id"))).alias("__last_ok"),
    )
    failing = per_url.where(~F.col("__last.status").eqNullSafe(200))
    after_ok = narrow.join(failing.select("url", "__last_ok"), "url").where(
        F.col("__last_ok").isNull() | (F.struct("requested_at", "response_id") > F.col("__last_ok"))
    )
    n_fail = after_ok.groupBy("url").agg(F.count(F.lit(1)).alias("n_failures"))
    return failing.join(n_fail, "url").select(
        "url",
        F.col("__last.status").alias("last_status"),
        F.col("__last.error").alias("last_error"),
        F.col("__last.requested_at").alias("last_at"),
        "n_failures",
    )


def host_request_load(responses: DataFrame) -> DataFrame:
    """Requests, failures and total elapsed time per host and UTC month."""
    return responses.groupBy(
        url_host(F.col("url")).alias("host"), utc_month_start(F.col("requested_at")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(~_ok(), 1)).alias("n_failed"),
        F.sum(F.col("elapsed_ms").cast("long")).alias("total_elapsed_ms"),
    )


def fetch_error_kinds(responses: DataFrame) -> DataFrame:
    """Failed downloads per datasource and error kind (text before the first ':'), transport or HTTP."""
    kind = F.trim(F.substring_index(F.col("error"), ":", 1))
    return (
        responses.where(F.col("error").isNotNull())
        .groupBy("datasource", kind.alias("kind"))
        .agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.countDistinct("url").alias("n_urls"),
            F.bool_and(F.col("status").isNull()).alias("transport"),
        )
    )


def approx_fetch_latency_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of elapsed_ms for successful fetches per host (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("elapsed_ms"), [0.5, 0.9, 0.99], accuracy)
    g = responses.where(_ok()).groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    return g.select("host", "n", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def payload_checksums(responses: DataFrame) -> DataFrame:
    """Size, MD5 and SHA-256 of every successful body; whether Content-Length agrees."""
    size = F.length("body").cast("long")
    return successful(responses).select(
        "response_id",
        "url",
        size.alias("size"),
        F.md5("body").alias("md5"),
        F.sha2("body", 256).alias("sha256"),
        (F.col("content_length") == size).alias("content_length_ok"),
    )


def payload_type_mismatch(responses: DataFrame) -> DataFrame:
    """Successful downloads whose bytes contradict the routed format (HTML behind a ZIP link...)."""
    rows = with_format(responses.where(_ok() & (F.length("body") > 0)))
    rows = rows.where(F.col("format").isin("csv", "zip")).withColumn("body_kind", body_kind(F.col("body")))
    bad = ((F.col("format") == "zip") & (F.col("body_kind") != "zip")) | (
        (F.col("format") == "csv") & (F.col("body_kind") != "other")
    )
    return rows.where(bad).select("response_id", "url", "format", "body_kind", "content_type")


def newest_payload_digests(responses: DataFrame) -> DataFrame:
    """Per URL the newest successful body's SHA-256 and size.

    Bodies are hashed where they are scanned and only the digest goes through
    the aggregation, so no body is shuffled.
    """
    hashed = successful(responses).select(
        "url", "requested_at", "response_id", F.sha2("body", 256).alias("sha256"), F.length("body").cast("long").alias("size")
    )
    return pick_per_key(hashed, ["url"], order=["requested_at", "response_id"], values=["response_id", "sha256", "size"])


def duplicate_payloads(responses: DataFrame) -> DataFrame:
    """Byte-identical bodies currently served under two or more URLs."""
    newest = newest_payload_digests(responses)
    g = newest.groupBy("sha256").agg(
        F.first("size").alias("size"),
        F.countDistinct("url").alias("n_urls"),
        F.array_sort(F.collect_set("url")).alias("urls"),
    )
    return g.where(F.col("n_urls") >= 2)


def csv_objects(responses: DataFrame) -> DataFrame:
    """Each successful direct-CSV download as one object named after the URL's last segment."""
    rows = with_format(successful(responses)).where(F.col("format") == "csv")
    return rows.select(
        "response_id",
        "url",
        base_name(F.col("url")).alias("filename"),
        F.length("body").cast("long").alias("size"),
        F.sha2("body", 256).alias("sha256"),
    )
