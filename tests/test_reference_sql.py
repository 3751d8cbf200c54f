"""Every deterministic query equals its DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, duckdb_with_tables, spark_rows
from devpulse.plans import (
    collector_jobs,
    dau_jobs,
    launch_reports,
    offset_reports,
    search_jobs,
)
from devpulse.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "parse_app_log": launch_reports.parse_app_log,
    "quarantine_app_logs": launch_reports.quarantine_app_logs,
    "quarantine_reason_counts": launch_reports.quarantine_reason_counts,
    "event_day_hour": launch_reports.event_day_hour,
    "dau_record": launch_reports.dau_record,
    "processing_day_index_name": launch_reports.processing_day_index_name,
    "first_launch_per_day": launch_reports.first_launch_per_day,
    "daily_active_devices": launch_reports.daily_active_devices,
    "daily_active_devices_local_tz": launch_reports.daily_active_devices_local_tz,
    "daily_device_set": launch_reports.daily_device_set,
    "dau_by_hour": launch_reports.dau_by_hour,
    "dau_by_area": launch_reports.dau_by_area,
    "dau_rollup_channel_version": launch_reports.dau_rollup_channel_version,
    "device_first_seen_day": launch_reports.device_first_seen_day,
    "new_devices_per_day": launch_reports.new_devices_per_day,
    "next_day_retention": launch_reports.next_day_retention,
    "rolling_7day_active_devices": launch_reports.rolling_7day_active_devices,
    "monthly_active_devices": launch_reports.monthly_active_devices,
    "launch_heavy_devices": launch_reports.launch_heavy_devices,
    "arrival_vs_event_winners": launch_reports.arrival_vs_event_winners,
    "late_arrival_profile": launch_reports.late_arrival_profile,
    "stream_late_arrivals": launch_reports.stream_late_arrivals,
    "stream_state_expiry": launch_reports.stream_state_expiry,
    "offset_ranges": launch_reports.offset_ranges,
    "batch_row_counts": launch_reports.batch_row_counts,
    "dau_batch": dau_jobs.dau_batch,
    "daily_partitioned_write": dau_jobs.daily_partitioned_write,
    "new_devices_increment": dau_jobs.new_devices_increment,
    "keyed_upsert": dau_jobs.keyed_upsert,
    "dau_reference_overwrite": dau_jobs.dau_legacy_layout,
    "dau_index_reconcile": dau_jobs.dau_index_reconcile,
    "dau_index_inventory": dau_jobs.dau_index_inventory,
    "stream_resume": dau_jobs.stream_resume,
    "ingest_raw_logs": collector_jobs.ingest_raw_logs,
    "route_logs": collector_jobs.route_logs,
    "archive_raw_logs": collector_jobs.archive_raw_logs,
    "collect_app_logs": collector_jobs.collect_app_logs,
    "route_counts_by_day": collector_jobs.route_counts_by_day,
    "repeated_messages": collector_jobs.repeated_messages,
    "extract_common_fields": collector_jobs.extract_common_fields,
    "message_field_profile": collector_jobs.message_field_profile,
    "dau_backfill_from_archive": collector_jobs.dau_backfill_from_archive,
    "latest_committed_offsets": offset_reports.latest_committed_offsets,
    "offset_commit_anomalies": offset_reports.offset_commit_anomalies,
    "consumer_lag": offset_reports.consumer_lag,
    "read_from_saved_offsets": offset_reports.read_from_saved_offsets,
    "save_consumer_offsets": offset_reports.save_consumer_offsets,
    "collection_scan": search_jobs.collection_scan,
    "match_text": search_jobs.match_text,
    "match_value": search_jobs.match_value,
    "term_filter_actor": search_jobs.term_filter_actor,
    "bool_search_filter": search_jobs.bool_search_filter,
    "sort_by_score": search_jobs.sort_by_score,
    "paginate": search_jobs.paginate,
    "movie_search": search_jobs.movie_search,
    "format_hits": search_jobs.format_hits,
    "document_put": search_jobs.document_put,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_with_tables(sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, sf001, duck, name):
    columns, expected = duckdb_rows(duck, REFERENCE_SQL[name])
    result = QUERIES[name](spark, sf001)
    assert result.columns == columns
    assert spark_rows(result, columns) == expected
