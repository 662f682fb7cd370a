"""Physical plans: no Python where built-in expressions suffice, narrow scans, partial aggregation."""

from __future__ import annotations

import re

import pytest

from harvestline.plans import ledger, listing, responses

PYTHON_NODES = ("MapInArrow", "PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")

NATIVE_JOBS = [
    listing.extract_anchors,
    listing.build_manifest,
    listing.current_manifest,
    listing.changed_pages,
    listing.snapshot_link_counts,
    listing.link_pattern_misses,
    ledger.read_ledger,
    ledger.pending_links,
    ledger.label_changes,
    ledger.ledger_current_members,
    responses.retry_outcomes,
    responses.failing_urls,
    responses.payload_checksums,
    responses.payload_type_mismatch,
    responses.duplicate_payloads,
    responses.ledger_inventory_reconcile,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_native_jobs_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize(
    "job",
    [responses.retry_outcomes, responses.failing_urls, responses.host_request_load, responses.fetch_error_kinds, responses.route_format],
    ids=lambda j: j.__name__,
)
def test_response_summaries_do_not_read_bodies(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("body:" not in s for s in schemas)


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(listing.extract_anchors(spark, sf001))
    assert "PushedFilters: [EqualNullSafe(status,200), IsNotNull(html)" in plan
    assert "ReadSchema: struct<snapshot_id:bigint,page_id:bigint,datasource:string,status:int,html:string>" in plan


def test_latest_row_per_key_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(ledger.read_ledger(spark, sf001))
    assert "partial_max" in plan
