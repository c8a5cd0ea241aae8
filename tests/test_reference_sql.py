"""Every job with a reference statement matches it, on the sf0.01 tables and
on the odd tables (nulls, repeated rows and repeated keys)."""

import pytest

import oracle
from tradelake.plans import history, ingest, lake, market, serving, topic

CASES = [
    (ingest, "record_contract", "RECORD_CONTRACT_SQL"),
    (ingest, "symbol_filter", "SYMBOL_FILTER_SQL"),
    (ingest, "parse_frames", "PARSE_FRAMES_SQL"),
    (ingest, "frame_rejects", "FRAME_REJECTS_SQL"),
    (ingest, "delivery_counts", "DELIVERY_COUNTS_SQL"),
    (ingest, "late_arrivals", "LATE_ARRIVALS_SQL"),
    (ingest, "unknown_symbols", "UNKNOWN_SYMBOLS_SQL"),
    (ingest, "price_text_anomalies", "PRICE_TEXT_ANOMALIES_SQL"),
    (ingest, "arrival_throughput", "ARRIVAL_THROUGHPUT_SQL"),
    (ingest, "stream_symbol_mismatch", "STREAM_SYMBOL_MISMATCH_SQL"),
    (ingest, "subscription_coverage", "SUBSCRIPTION_COVERAGE_SQL"),
    (topic, "checkpoint_resume", "CHECKPOINT_RESUME_SQL"),
    (topic, "consumer_lag", "CONSUMER_LAG_SQL"),
    (topic, "replayed_records", "REPLAYED_RECORDS_SQL"),
    (topic, "partition_skew", "PARTITION_SKEW_SQL"),
    (lake, "partition_columns", "PARTITION_COLUMNS_SQL"),
    (lake, "symbol_from_path", "SYMBOL_FROM_PATH_SQL"),
    (lake, "lake_scan", "LAKE_SCAN_SQL"),
    (lake, "serving_projection", "SERVING_PROJECTION_SQL"),
    (lake, "late_routing", "LATE_ROUTING_SQL"),
    (lake, "lake_partition_inventory", "LAKE_PARTITION_INVENTORY_SQL"),
    (lake, "small_file_report", "SMALL_FILE_REPORT_SQL"),
    (lake, "orphan_file_rows", "ORPHAN_FILE_ROWS_SQL"),
    (lake, "missing_lake_files", "MISSING_LAKE_FILES_SQL"),
    (serving, "dedupe_trades", "DEDUPE_TRADES_SQL"),
    (serving, "duplicate_report", "DUPLICATE_REPORT_SQL"),
    (serving, "serving_month_partitions", "SERVING_MONTH_PARTITIONS_SQL"),
    (serving, "trade_id_gaps", "TRADE_ID_GAPS_SQL"),
    (serving, "fill_range_islands", "FILL_RANGE_ISLANDS_SQL"),
    (serving, "serving_repair", "SERVING_REPAIR_SQL"),
    (market, "ohlcv_1m", "OHLCV_1M_SQL"),
    (market, "ohlcv_1h", "OHLCV_1H_SQL"),
    (market, "daily_summary", "DAILY_SUMMARY_SQL"),
    (market, "taker_flow_hourly", "TAKER_FLOW_HOURLY_SQL"),
    (market, "top_symbols_by_notional", "TOP_SYMBOLS_BY_NOTIONAL_SQL"),
    (market, "largest_trades_per_symbol", "LARGEST_TRADES_PER_SYMBOL_SQL"),
    (market, "volume_by_quote_asset", "VOLUME_BY_QUOTE_ASSET_SQL"),
    (market, "realized_volatility_hourly", "REALIZED_VOLATILITY_HOURLY_SQL"),
    (market, "price_jumps", "PRICE_JUMPS_SQL"),
    (market, "activity_sessions", "ACTIVITY_SESSIONS_SQL"),
    (market, "ingestion_latency_stats", "INGESTION_LATENCY_STATS_SQL"),
    (market, "fills_per_trade_stats", "FILLS_PER_TRADE_STATS_SQL"),
    (market, "trade_size_histogram", "TRADE_SIZE_HISTOGRAM_SQL"),
    (market, "taker_markouts", "TAKER_MARKOUTS_SQL"),
    (market, "daily_return_correlation", "DAILY_RETURN_CORRELATION_SQL"),
    (ingest, "quarantine_trend", "QUARANTINE_TREND_SQL"),
    (ingest, "feed_silence_minutes", "FEED_SILENCE_MINUTES_SQL"),
    (history, "serving_lake_reconciliation", "SERVING_LAKE_RECONCILIATION_SQL"),
    (history, "hourly_bar_restatement", "HOURLY_BAR_RESTATEMENT_SQL"),
]


@pytest.mark.parametrize("module,job,statement", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, tables, module, job, statement):
    folder = request.getfixturevalue(tables)
    problems = oracle.compare(getattr(module, job)(spark, folder), getattr(module, statement), folder)
    assert not problems, "\n".join(problems)
