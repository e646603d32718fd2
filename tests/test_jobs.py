"""Test each built-in job against its reference SQL on stored, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from cartwake.model import TABLE_SCHEMAS
from cartwake.plans import (
    broker_sql,
    consuming_sql,
    counting_sql,
    journeys_sql,
    metrics_sql,
    products_sql,
    publishing_sql,
    quality_sql,
    repair_sql,
    visitors_sql,
)
from cartwake.plans.catalogue import JOBS
from cartwake.session import temporary_settings
from cartwake.storage import scratch_space
from tests import awkward
from tests.rows import LARGE_SCALE_CONF, to_multiset, write_tables

SQL_BY_JOB = {
    "windowed_action_counts": counting_sql.ALL_WINDOWS,
    "stream_action_counts_to_collection": counting_sql.CLOSED_WINDOWS,
    "stream_action_counts_fanout": counting_sql.CLOSED_WINDOWS_PER_SINK,
    "stream_action_counts_restart": counting_sql.WINDOWS_BY_RUN,
    "stream_counts_from_latest": counting_sql.WINDOWS_SINCE_FIRST_START,
    "stream_counts_late_arrivals": counting_sql.WINDOWS_WITHOUT_LATE_EVENTS,
    "stream_live_counts_upsert": counting_sql.ALL_WINDOWS,
    "stream_counts_drain_on_shutdown": counting_sql.DRAINED_WINDOWS,
    "stream_sliding_action_rates": counting_sql.SLIDING_RATES,
    "rollup_action_counts": counting_sql.ROLLUP,
    "action_count_spikes": counting_sql.SPIKES,
    "topic_action_matrix": counting_sql.TOPIC_ACTION_MATRIX,
    "publish_shopper_events": publishing_sql.PUBLISHED_EVENTS,
    "publish_and_count_end_to_end": publishing_sql.PUBLISHED_COUNTS,
    "live_system_across_restart": publishing_sql.OUTPUTS_BY_WAVE,
    "normalize_payloads": publishing_sql.NORMALIZED_PAYLOADS,
    "atomic_raw_republish": publishing_sql.REPLAY_COPY,
    "decode_events": consuming_sql.DECODED_EVENTS,
    "stream_event_log": consuming_sql.LOG_ENTRIES,
    "stream_archive_events": consuming_sql.ARCHIVE_SUMMARY,
    "stream_drop_retried_sends": consuming_sql.DISTINCT_EVENTS,
    "resume_from_committed_offsets": consuming_sql.UNREAD_EVENTS,
    "stream_topic_totals_exposition": metrics_sql.TOPIC_COUNTERS,
    "pushed_counts_to_metrics_page": metrics_sql.ACTION_METRICS,
    "exporter_request_counters": metrics_sql.EXPORTER_COUNTERS,
    "sample_topic_totals_15s": metrics_sql.SAMPLED_TOTALS,
    "ingest_metric_scrapes": metrics_sql.SAMPLES,
    "downsample_metric_series": metrics_sql.SERIES_SUMMARIES,
    "counter_increase_per_minute": metrics_sql.COUNTER_INCREASE,
    "scrape_outages": metrics_sql.OUTAGES,
    "missed_scrapes": metrics_sql.MISSED_SCRAPES,
    "exporter_request_outcomes": metrics_sql.REQUEST_OUTCOMES,
    "validate_and_quarantine_messages": quality_sql.VALIDATION_RESULTS,
    "strict_read_stops": quality_sql.STRICT_READER_FAILURES,
    "out_of_domain_values": quality_sql.UNDECLARED_VALUES,
    "payload_schema_drift": quality_sql.SCHEMA_DRIFT,
    "compact_count_documents": repair_sql.COMPACTED_DOCUMENTS,
    "reconcile_counts_with_log": repair_sql.RECONCILED_COUNTS,
    "backfill_counts_merge": repair_sql.MERGED_COUNTS,
    "merge_small_deliveries": repair_sql.ROWS_BY_DELIVERY,
    "consumer_group_lag": broker_sql.CONSUMER_LAG,
    "consumer_commit_latency": broker_sql.COMMIT_LATENCY,
    "offset_gaps": broker_sql.OFFSET_GAPS,
    "partition_load": broker_sql.PARTITION_LOAD,
    "send_delivery_audit": broker_sql.SEND_AUDIT,
    "topic_silences": broker_sql.IDLE_PERIODS,
    "watermark_delay_tradeoff": broker_sql.LATE_EVENT_RATES,
    "consumer_rewinds": broker_sql.OFFSET_REWINDS,
    "window_closing_times": broker_sql.WINDOW_CLOSE_TIMES,
    "fast_visitor_clocks": broker_sql.CLOCK_SKEW,
    "resend_count_inflation": broker_sql.DUPLICATE_INFLATION,
    "stream_visits": visitors_sql.VISITS,
    "stream_abandoned_carts": visitors_sql.ABANDONED_CARTS,
    "stream_search_click_through": visitors_sql.SEARCH_CLICK_THROUGH,
    "high_rate_visitors": visitors_sql.HIGH_RATE_VISITORS,
    "target_usage": visitors_sql.TARGET_USAGE,
    "top_search_terms": visitors_sql.TOP_SEARCH_TERMS,
    "stream_product_availability": products_sql.LATEST_AVAILABILITY,
    "stream_trending_products": products_sql.TRENDING_PRODUCTS,
    "product_unavailable_spells": products_sql.UNAVAILABLE_PERIODS,
    "product_engagement": products_sql.PRODUCT_ENGAGEMENT,
    "carted_product_groups": products_sql.PRODUCT_GROUPS,
    "frequent_cart_sets": products_sql.FREQUENT_ITEMSETS,
    "scripted_session_progress": journeys_sql.SCRIPT_PROGRESS,
    "search_to_cart_attribution": journeys_sql.ATTRIBUTED_ADDS,
    "purchase_funnel": journeys_sql.FUNNEL,
    "topic_transitions": journeys_sql.TRANSITIONS,
    "page_checkout_probability": journeys_sql.CHECKOUT_PROBABILITY,
}


@pytest.fixture(scope="module")
def folders(spark, stored_tables, tmp_path_factory) -> dict[str, str]:
    empty_tables = dict.fromkeys(TABLE_SCHEMAS, [])
    return {
        "stored": str(stored_tables / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), **empty_tables),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Map each selected case to a future. Small jobs are mostly idle, so run them concurrently."""

    def run_job(name: str, dataset: str):
        session = spark.newSession()
        settings = LARGE_SCALE_CONF if dataset == "awkward" else {}
        with temporary_settings(session, settings), scratch_space(session):
            return JOBS[name](session, folders[dataset]).toArrow()

    selected = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def run_sql(query: str, data_dir: str):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


@pytest.mark.parametrize("tables", ["stored", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(SQL_BY_JOB[name], folders[tables])
    result = results[name, tables].result()
    assert result.column_names == expected.column_names
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected)
    assert not actual_rows - expected_rows and not expected_rows - actual_rows
    assert result.num_rows or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
def test_job_without_reference_sql_handles_empty_tables(results, name, tables):
    expected_row_count = 9 * 24 if name == "forecast_topic_traffic" else 0
    assert results[name, tables].result().num_rows == expected_row_count
