"""Jobs compared with independent DuckDB formulations on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from comove.plans import jobs, outputs
from comove.plans import reference_sql as R

from .frames import assert_frames_match, duckdb_frame

CASES = [
    ("scan_raw_tree", jobs.scan_raw_tree, R.SCAN_RAW_TREE_SQL),
    ("clean_quotes", jobs.clean_quotes, R.CLEAN_QUOTES_SQL),
    ("dedup_quotes", jobs.dedup_quotes, R.DEDUP_QUOTES_SQL),
    ("revision_log", jobs.revision_log, R.REVISION_LOG_SQL),
    ("quotes_as_of", jobs.quotes_as_of, R.QUOTES_AS_OF_SQL),
    ("forward_fill", jobs.forward_fill, R.FORWARD_FILL_SQL),
    ("calendar_gaps", jobs.calendar_gaps, R.CALENDAR_GAPS_SQL),
    ("fx_rate_calendar", jobs.fx_rate_calendar, R.FX_RATE_CALENDAR_SQL),
    ("fx_coverage", jobs.fx_coverage, R.FX_COVERAGE_SQL),
    ("processed_bars", jobs.processed_bars, R.PREPROCESS_QUOTES_SQL),
    ("daily_returns", jobs.daily_returns, R.DAILY_RETURNS_SQL),
    ("correlation_matrix", jobs.correlation_matrix, R.CORRELATION_MATRIX_SQL),
    ("lead_lag_correlation", jobs.lead_lag_correlation, R.LEAD_LAG_CORRELATION_SQL),
    ("rolling_volatility", jobs.rolling_volatility, R.ROLLING_VOLATILITY_SQL),
    ("summary_stats", jobs.summary_stats, R.SUMMARY_STATS_SQL),
    ("return_histogram", jobs.return_histogram, R.RETURN_HISTOGRAM_SQL),
    ("describe_series", jobs.describe_series, R.DESCRIBE_SERIES_SQL),
    ("top_correlated_series", jobs.top_correlated_series, R.TOP_CORRELATED_SERIES_SQL),
    ("parse_abbreviated_number", jobs.parse_abbreviated_number, R.PARSE_ABBREVIATED_NUMBER_SQL),
    ("catalog_coverage", jobs.catalog_coverage, R.CATALOG_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    actual = job(spark, sf001).toPandas()
    assert_frames_match(actual, duckdb_frame(sql, sf001))


@pytest.mark.parametrize("name,job,sql", CASES[:11], ids=[c[0] for c in CASES[:11]])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    actual = job(spark, odd_dir).toPandas()
    assert_frames_match(actual, duckdb_frame(sql, odd_dir))


def test_written_processed_folders_round_trip(spark, sf0001):
    actual = outputs.preprocess_quotes(spark, sf0001).toPandas()
    assert_frames_match(actual, duckdb_frame(R.PREPROCESS_QUOTES_SQL, sf0001))
