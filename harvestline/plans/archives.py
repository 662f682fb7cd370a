"""Jobs over the downloaded ZIP archives: entries, contents and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestline.functions.paths import base_name
from harvestline.operators import archives as A
from harvestline.operators import responses as R
from harvestline.sources.tables import Tables

LISTING_COLUMNS = ["response_id", "url", "member_pos", "member", "size", "error"]
TOP_ARCHIVES = 20
TOP_MEMBERS = 50


def zip_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful downloads of URLs routed as ZIP."""
    return A.zip_payloads(Tables(spark, tables_dir).file_responses)


def newest_zip_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL its newest successful response, kept when the URL routes as ZIP."""
    responses = Tables(spark, tables_dir).file_responses
    return A.zip_payloads(R.newest_successful(responses))


def member_listing(spark: SparkSession, tables_dir: str, keys=("response_id", "url")) -> DataFrame:
    """Entry listing of every downloaded archive, with the given key columns."""
    return A.list_members(zip_payloads(spark, tables_dir), keys)


def list_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every downloaded archive, in archive order; unreadable archives as error rows."""
    return member_listing(spark, tables_dir).select(*LISTING_COLUMNS)


def explode_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every downloaded archive with its decompressed bytes."""
    rows = A.explode_archives(zip_payloads(spark, tables_dir))
    return rows.select("response_id", "member_pos", "member", "content", "error")


def data_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive entries that are data files (extension csv or txt, any case)."""
    return A.data_members(member_listing(spark, tables_dir)).select("response_id", "member_pos", "member")


def data_members_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive entries whose path contains '.csv', the older tool's rule."""
    return A.data_members(member_listing(spark, tables_dir), rule="contains").select("response_id", "member_pos", "member")


def first_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first kept data entry of each archive, which the older tool recorded."""
    return A.first_member(A.data_members(member_listing(spark, tables_dir)))


def base_name_of_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name (text after the last '/') of every archive entry."""
    return A.member_base_names(member_listing(spark, tables_dir))


def archive_member_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, folders, kept files and uncompressed bytes per readable archive."""
    return A.archive_member_stats(member_listing(spark, tables_dir))


def empty_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable archives with no data entry; they are fetched again every run."""
    return A.empty_archives(member_listing(spark, tables_dir))


def corrupt_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP-routed downloads that cannot be opened, with 'not_zip' or 'damaged'."""
    payloads = zip_payloads(spark, tables_dir)
    return A.corrupt_payloads(payloads, A.list_members(payloads))


def member_extension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, archives and bytes per file extension inside the archives."""
    return A.member_extension_counts(member_listing(spark, tables_dir))


def unsafe_member_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive entries whose names must never be used as paths, with the reason."""
    return A.unsafe_member_paths(member_listing(spark, tables_dir))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    k rows per partition, so only the k winners meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_archives_by_size(spark: SparkSession, tables_dir: str, k: int = TOP_ARCHIVES) -> DataFrame:
    """The k currently served archives with the most uncompressed bytes."""
    listing = A.list_members(newest_zip_payloads(spark, tables_dir))
    sizes = listing.where(F.col("error").isNull()).groupBy("url").agg(
        F.sum("size").cast("long").alias("total_size"), F.count(F.lit(1)).alias("n_entries")
    )
    ranked = _ranked(sizes, [F.col("total_size").desc(), F.col("url").asc()], k)
    return ranked.select("rank", "url", "total_size", "n_entries")


def largest_members(spark: SparkSession, tables_dir: str, k: int = TOP_MEMBERS) -> DataFrame:
    """The k largest data files inside currently served archives."""
    kept = A.data_members(A.list_members(newest_zip_payloads(spark, tables_dir)))
    ranked = _ranked(kept, [F.col("size").desc(), F.col("url").asc(), F.col("member_pos").asc()], k)
    return ranked.select("rank", "url", "member_pos", "member", "size")


def kept_member_digests(archives: DataFrame) -> DataFrame:
    """Size and SHA-256 of every kept data entry of the given archives.

    One pass over the bodies hashes every entry in Python; the name rule then
    keeps the data entries in Spark. No body is joined or shuffled.
    """
    return A.data_members(A.member_digests(archives))


def duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files repeated byte for byte across archives of different URLs."""
    digests = kept_member_digests(newest_zip_payloads(spark, tables_dir)).where(F.col("error").isNull())
    g = digests.groupBy("sha256").agg(
        F.first("size").cast("long").alias("size"),
        F.count(F.lit(1)).alias("n_members"),
        F.countDistinct("url").alias("n_urls"),
        F.array_sort(F.collect_set(base_name(F.col("member")))).alias("basenames"),
    )
    return g.where(F.col("n_urls") >= 2).select("sha256", "size", "n_members", "n_urls", "basenames")


def approx_member_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90, p99 and maximum size of data files inside archives, per datasource."""
    kept = A.data_members(member_listing(spark, tables_dir, keys=("response_id", "url", "datasource")))
    q = F.percentile_approx(F.col("size"), [0.5, 0.9, 0.99], accuracy)
    g = kept.groupBy("datasource").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"), F.max("size").alias("max_size"))
    return g.select(
        "datasource",
        "n",
        *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        F.col("max_size").cast("long").alias("max_size"),
    )
