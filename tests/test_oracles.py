"""Every query with a DuckDB statement of its result is compared with it, on two data folders.

The DuckDB statements are written independently of the Spark plans (window
dedup instead of min-of-struct, correlated products instead of the running
window product, ASOF joins, quantile_cont ...), so agreement checks the logic,
not a transcription.
"""

from __future__ import annotations

import pytest

from barforge.plans import adjust, backtest, history, maintenance, scan, studies, validate
from tests.compare import assert_same_rows, duck_rows, duck_views, spark_rows

CASES = [
    (adjust.scan_minute_bars, adjust.SCANNED_BARS_SQL),
    (adjust.dedup_bars, adjust.DEDUP_COUNTS_SQL),
    (adjust.exchange_date_bars, adjust.EXCHANGE_DATE_SQL),
    (adjust.regular_hours_bars, adjust.REGULAR_HOURS_SQL),
    (adjust.filter_years, adjust.FILTER_YEARS_SQL),
    (adjust.clean_splits, adjust.CLEAN_SPLITS_SQL),
    (adjust.split_factors, adjust.SPLIT_FACTORS_SQL),
    (adjust.ingest_split_feed, adjust.SPLIT_FEED_SQL),
    (adjust.merge_split_sources, adjust.MERGED_SPLITS_SQL),
    (adjust.attach_split_factor, adjust.ATTACH_SPLIT_FACTOR_SQL),
    (adjust.adjusted_minute_bars, adjust.ADJUSTED_MINUTE_BARS_SQL),
    (adjust.adjusted_daily_bars, adjust.DAILY_FROM_ADJUSTED_SQL),
    (adjust.daily_ohlcv_unadjusted, adjust.DAILY_UNADJUSTED_SQL),
    (adjust.regular_session_ohlcv, adjust.REGULAR_SESSION_SQL),
    (adjust.adjusted_session_bars, adjust.ADJUSTED_SESSION_SQL),
    (adjust.adjustment_state_check, adjust.ADJUSTMENT_STATE_SQL),
    (validate.trading_calendar, validate.TRADING_CALENDAR_SQL),
    (validate.top_tickers, validate.TOP_TICKERS_SQL),
    (validate.missing_trading_days, validate.MISSING_TRADING_DAYS_SQL),
    (validate.first_missing_dates, validate.FIRST_MISSING_DATES_SQL),
    (validate.unexpected_dates, validate.UNEXPECTED_DATES_SQL),
    (validate.date_coverage, validate.DATE_COVERAGE_SQL),
    (validate.weekend_dates, validate.WEEKEND_DATES_SQL),
    (validate.ticker_date_coverage, validate.TICKER_DATE_COVERAGE_SQL),
    (validate.minute_quality, validate.MINUTE_QUALITY_SQL),
    (validate.ohlc_violations, validate.OHLC_VIOLATIONS_SQL),
    (validate.volume_integrity, validate.VOLUME_INTEGRITY_SQL),
    (validate.extreme_volume, validate.EXTREME_VOLUME_SQL),
    (validate.yearly_volume_stats, validate.YEARLY_VOLUME_STATS_SQL),
    (validate.chronic_zero_volume, validate.CHRONIC_ZERO_VOLUME_SQL),
    (validate.worst_zero_volume, validate.WORST_ZERO_VOLUME_SQL),
    (validate.price_sanity, validate.PRICE_SANITY_SQL),
    (validate.price_distribution, validate.PRICE_DISTRIBUTION_SQL),
    (validate.ticker_lifecycle, validate.TICKER_LIFECYCLE_SQL),
    (validate.listing_status, validate.LISTING_STATUS_SQL),
    (validate.lifecycle_buckets, validate.LIFECYCLE_BUCKETS_SQL),
    (validate.short_lived_tickers, validate.SHORT_LIVED_TICKERS_SQL),
    (validate.data_freshness, validate.DATA_FRESHNESS_SQL),
    (validate.stale_tickers, validate.STALE_TICKERS_SQL),
    (validate.session_counts, validate.SESSION_COUNTS_SQL),
    (validate.minute_gaps, validate.MINUTE_GAPS_SQL),
    (validate.reconcile_minute_daily, validate.RECONCILE_SQL),
    (validate.quote_spreads, validate.QUOTE_SPREADS_SQL),
    (validate.health_verdict, validate.HEALTH_VERDICT_SQL),
    (maintenance.partition_inventory, maintenance.PARTITION_INVENTORY_SQL),
    (maintenance.compaction_summary, maintenance.COMPACTION_SUMMARY_SQL),
    (maintenance.latest_file_per_ticker, maintenance.LATEST_FILE_PER_TICKER_SQL),
    (maintenance.file_completeness, maintenance.FILE_COMPLETENESS_SQL),
    (maintenance.unprocessed_files, maintenance.UNPROCESSED_FILES_SQL),
    (maintenance.run_summary, maintenance.RUN_SUMMARY_SQL),
    (maintenance.schema_conformance, maintenance.SCHEMA_CONFORMANCE_SQL),
    (maintenance.late_arrivals, maintenance.LATE_ARRIVALS_SQL),
    (maintenance.compact_minute_files, maintenance.COMPACT_MINUTE_FILES_SQL),
    (scan.morning_surge, scan.MORNING_SURGE_SQL),
    (scan.relative_volume, scan.RELATIVE_VOLUME_SQL),
    (scan.gap_up, scan.GAP_UP_SQL),
    (scan.close_strength, scan.CLOSE_STRENGTH_SQL),
    (scan.retracement, scan.RETRACEMENT_SQL),
    (scan.technical_context, scan.TECHNICAL_CONTEXT_SQL),
    (scan.stock_profile_filter, scan.STOCK_PROFILE_FILTER_SQL),
    (scan.momentum_screens, scan.MOMENTUM_SCREENS_SQL),
    (scan.staged_funnel, scan.STAGED_FUNNEL_SQL),
    (scan.risk_filters, scan.RISK_FILTERS_SQL),
    (scan.daily_selection, scan.DAILY_SELECTION_SQL),
    (scan.scan_outcomes, scan.SCAN_OUTCOMES_SQL),
    (scan.threshold_sweep, scan.THRESHOLD_SWEEP_SQL),
    (scan.entry_exit_sweep, scan.ENTRY_EXIT_SWEEP_SQL),
    (scan.threshold_search, scan.THRESHOLD_SEARCH_SQL),
    (scan.split_volume_check, scan.SPLIT_VOLUME_CHECK_SQL),
    (backtest.combination_sweep, backtest.COMBINATION_SWEEP_SQL),
    (backtest.selection_backtest, backtest.SELECTION_BACKTEST_SQL),
    (backtest.surge_onsets, backtest.SURGE_ONSETS_SQL),
    (history.daily_history, history.DAILY_HISTORY_SQL),
    (history.restate_for_new_splits, history.RESTATED_DAYS_SQL),
    (history.split_announcements, history.SPLIT_ANNOUNCEMENTS_SQL),
    (studies.catalyst_study, studies.CATALYST_STUDY_SQL),
    (studies.overhead_resistance, studies.OVERHEAD_RESISTANCE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, folder, query, sql):
    got = spark_rows(query(spark, folder))
    want = duck_rows(duck_views(folder), sql)
    assert_same_rows(got, want, rel=1e-9, abs_=1e-7)
