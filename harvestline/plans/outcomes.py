"""How every work item of a run ends, judged from the recorded downloads.

The report covers all links that the current listings offer, so a publisher's
broken link, an archive without data files and a file that lost its key to
another are seen in one table next to what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline import config
from harvestline.functions.paths import REDIRECT_STATUSES, redirect_target, route_format
from harvestline.operators import discovery as D
from harvestline.operators import landing as LD
from harvestline.operators import ledger as LG
from harvestline.operators.common import checked_broadcast, pick_per_key
from harvestline.operators.redirects import chain_ends
from harvestline.plans.ledger import stored_ledger
from harvestline.plans.listing import current_manifest
from harvestline.sources.tables import Tables

OUTCOME_COLUMNS = ["url", "display_name", "datasource", "outcome", "attempts", "reason"]
TRIES = 3


def final_answers(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """``url, response_id, failure``: the answer that each URL's redirects lead to.

    A URL's answer is its newest response; a redirect leads on to its target.
    ``response_id`` is that of an answer with status 200 and a body; without
    one it is NULL and ``failure`` says why.
    """
    newest = pick_per_key(
        responses.select("url", "requested_at", "response_id", "status", "location", "error", F.col("body").isNotNull().alias("has_body")),
        ["url"], order=["requested_at", "response_id"], values=["response_id", "status", "location", "error", "has_body"],
    )
    leads_on = F.coalesce(F.col("status").isin(*REDIRECT_STATUSES) & F.col("location").isNotNull(), F.lit(False))
    edges = newest.where(leads_on).select("url", redirect_target(F.col("url"), F.col("location")).alias("target"))
    ends = chain_ends(edges).select("url", "final_url", "loop")
    reached = urls.select("url").join(ends, "url", "left").withColumn("at", F.when(F.col("loop"), None).otherwise(F.coalesce("final_url", "url")))
    answers = newest.select(F.col("url").alias("at"), "response_id", "status", "error", "has_body")
    usable = F.col("status").eqNullSafe(200) & F.col("has_body")
    failure = (
        F.when(F.col("loop"), F.lit("redirect loop"))
        .when(F.col("response_id").isNull(), F.lit("no answer recorded"))
        .when(~usable, F.concat_ws(": ", F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("none"))), "error"))
    )
    return reached.join(answers, "at", "left").select("url", F.when(usable, F.col("response_id")).alias("response_id"), failure.alias("failure"))


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each current link ends: skipped, unsupported, fetch_failed, landed, empty or not_landed, and why."""
    t = Tables(spark, tables_dir)
    work = D.first_link_per_url(current_manifest(spark, tables_dir)).select("url", "display_name", "datasource")
    current = LG.current_rows(stored_ledger(spark, tables_dir))
    skipped = LG.skipped_links(work, current).select("url", F.lit(True).alias("skipped"))
    items = work.join(skipped, "url", "left").withColumn("unsupported", route_format(F.col("url")) == "unsupported").checkpoint()
    fetched = final_answers(items.where("skipped is null and not unsupported"), t.file_responses).checkpoint()

    # Several links may lead to one response, so its bytes are matched to every one of them.
    wanted = fetched.where("response_id is not null").join(items.select("url", "datasource"), "url")
    payloads = t.file_responses.select("response_id", "body").join(checked_broadcast(wanted, row_bytes=1024), "response_id")
    landed = LD.land_outcomes(LD.candidate_objects(payloads), t.object_inventory)
    per_url = landed.groupBy("url").agg(
        F.bool_and(F.col("outcome").isin("new", "identical")).alias("complete"),
        F.concat_ws(", ", F.array_sort(F.collect_set(F.when(~F.col("outcome").isin("new", "identical"), F.col("outcome"))))).alias("kinds"),
        F.min("error").alias("error"),
    )
    outcome = (
        F.when(F.col("skipped"), F.lit("skipped"))
        .when(F.col("unsupported"), F.lit("unsupported"))
        .when(F.col("response_id").isNull(), F.lit("fetch_failed"))
        .when(F.col("complete").isNull(), F.lit("empty"))
        .when(F.col("complete"), F.lit("landed"))
        .otherwise(F.lit("not_landed"))
    )
    reason = (
        F.when(F.col("outcome") == "unsupported", F.lit("the URL names neither a CSV nor a ZIP file"))
        .when(F.col("outcome") == "fetch_failed", F.col("failure"))
        .when(F.col("outcome") == "not_landed", F.concat_ws(": ", "kinds", "error"))
    )
    attempts = F.when(F.col("outcome").isin("skipped", "unsupported"), 0).when(F.col("outcome") == "fetch_failed", TRIES).otherwise(1)
    report = items.join(fetched, "url", "left").join(per_url, "url", "left").withColumn("outcome", outcome)
    path = f"{config.run_folder(spark, 'ingest-outcomes')}/report"
    report.withColumn("attempts", attempts).withColumn("reason", reason).select(*OUTCOME_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)
