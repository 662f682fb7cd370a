"""Jobs against their reference SQL, run by DuckDB over the same tables.

Run on the sf0.01 tables and on the small "odd" copy, which holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from harvestline.plans import ledger, listing, responses, streams
from tests.conftest import data_dir
from tests.oracle import assert_same

PAIRS = [
    (listing.listing_urls, listing.LISTING_URLS_SQL),
    (listing.check_status, listing.STATUS_OK_SQL),
    (listing.extract_anchors, listing.EXTRACT_ANCHORS_SQL),
    (listing.anchor_label, listing.ANCHOR_LABEL_SQL),
    (listing.file_links, listing.FILE_LINKS_SQL),
    (listing.build_manifest, listing.BUILD_MANIFEST_SQL),
    (listing.current_manifest, listing.CURRENT_FILE_LINKS_SQL),
    (listing.link_counts, listing.LINKS_PER_DATASOURCE_SQL),
    (listing.first_link_per_url, listing.FIRST_LINK_PER_URL_SQL),
    (listing.nth_link, listing.SECOND_LINK_PER_DATASOURCE_SQL),
    (listing.latest_snapshot_per_page, listing.LATEST_USABLE_SNAPSHOT_SQL),
    (listing.link_first_last_seen, listing.FIRST_LAST_SEEN_SQL),
    (listing.snapshot_link_counts, listing.SNAPSHOT_LINK_COUNTS_SQL),
    (listing.page_fetch_failures, listing.FETCH_HEALTH_PER_MONTH_SQL),
    (listing.null_label_report, listing.NULL_LABELS_SQL),
    (listing.url_label_conflicts, listing.URL_LABEL_CONFLICTS_SQL),
    (listing.link_pattern_misses, listing.LINK_PATTERN_MISSES_SQL),
    (listing.changed_pages, listing.SNAPSHOT_CHANGES_SQL),
    (listing.removed_links, listing.VANISHED_LINKS_SQL),
    (listing.new_links_per_snapshot, listing.FIRST_LISTING_OF_LINK_SQL),
    (listing.validate_snapshots, listing.UNTRUSTED_SNAPSHOTS_SQL),
    (ledger.read_ledger, ledger.CURRENT_LEDGER_SQL),
    (ledger.compact_ledger, ledger.CURRENT_LEDGER_SQL),
    (ledger.ledger_current_members, ledger.CURRENT_MEMBERS_SQL),
    (ledger.ledger_as_of, ledger.LEDGER_AS_OF_2024_07_SQL),
    (ledger.ledger_lookup, ledger.LABELS_PER_URL_SQL),
    (ledger.ledger_exact_duplicates, ledger.EXACT_DUPLICATES_SQL),
    (ledger.label_changes, ledger.LABEL_SEGMENTS_SQL),
    (ledger.downloads_per_month, ledger.RECORDS_PER_MONTH_SQL),
    (ledger.datasource_freshness, ledger.FRESHNESS_AT_2027_SQL),
    (ledger.object_key, ledger.CURRENT_OBJECT_KEYS_SQL),
    (ledger.append_ledger, ledger.APPENDED_LEDGER_SQL),
    (ledger.upsert_ledger, ledger.MERGED_LEDGER_SQL),
    (ledger.migrate_legacy_ledger, ledger.MIGRATED_LEGACY_SQL),
    (ledger.legacy_ledger_diff, ledger.LEGACY_DIFF_SQL),
    (ledger.validate_ledger, ledger.LEDGER_RULE_FAILURES_SQL),
    (ledger.validate_incoming, ledger.INCOMING_RULE_FAILURES_SQL),
    (ledger.pending_links, ledger.PENDING_LINKS_SQL),
    (ledger.skipped_links, ledger.SKIPPED_LINKS_SQL),
    (ledger.relabelled_links, ledger.RELABELLED_LINKS_SQL),
    (ledger.pending_by_datasource, ledger.PENDING_PER_DATASOURCE_SQL),
    (ledger.never_ingested_links, ledger.NEVER_INGESTED_SQL),
    (responses.route_format, responses.URL_FORMATS_SQL),
    (responses.response_status_summary, responses.STATUS_SUMMARY_SQL),
    (responses.retry_outcomes, responses.RETRY_OUTCOMES_SQL),
    (responses.failing_urls, responses.FAILING_URLS_SQL),
    (responses.host_request_load, responses.HOST_LOAD_SQL),
    (responses.fetch_error_kinds, responses.ERROR_KINDS_SQL),
    (responses.payload_checksums, responses.PAYLOAD_CHECKSUMS_SQL),
    (responses.payload_type_mismatch, responses.PAYLOAD_TYPE_MISMATCH_SQL),
    (responses.duplicate_payloads, responses.DUPLICATE_PAYLOADS_SQL),
    (responses.csv_objects, responses.CSV_OBJECTS_SQL),
    (responses.redirect_resolution, responses.REDIRECT_RESOLUTION_SQL),
    (responses.redirect_loops, responses.REDIRECT_CYCLES_SQL),
    (responses.ledger_inventory_reconcile, responses.RECONCILE_SQL),
    (responses.orphan_objects, responses.ORPHANS_SQL),
    (responses.cold_storage_objects, responses.COLD_STORAGE_SQL),
    (responses.inventory_by_datasource, responses.INVENTORY_PER_DATASOURCE_SQL),
    (streams.stream_latest_snapshots, listing.LATEST_USABLE_SNAPSHOT_SQL),
    (streams.stream_new_links, streams.FIRST_OFFER_PER_URL_SQL),
    (streams.stream_status_counts, streams.RESPONSE_COUNTS_SQL),
    (streams.stream_ledger_current, ledger.CURRENT_LEDGER_SQL),
]


def _folders():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_dir(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, job, sql, folder):
    tables = os.path.normpath(os.path.join(data_dir(), folder))
    assert_same(job(spark, tables), tables, sql)


def test_manifest_is_not_empty(spark, sf001):
    """The listing tables do offer file links, so the comparisons above are not vacuous."""
    assert listing.current_manifest(spark, sf001).count() > 0
    assert ledger.pending_links(spark, sf001).count() > 0
    assert ledger.skipped_links(spark, sf001).count() > 0
