"""Physical-plan properties: pushdown, pruning, no row-at-a-time Python, partitioned windows."""

from __future__ import annotations

import contextlib
import io
import re

from comove.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_processing_plan_has_no_python_and_prunes_columns(spark, sf001):
    plan = _plan(jobs.processed_bars(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas
    for schema in schemas:
        assert "ticker:" not in schema and "adj_close:" not in schema and "change_pct:" not in schema


def test_file_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.scan_numeric_quotes(spark, sf001))
    assert "PushedFilters" in plan and "StringStartsWith(file_path,raw/)" in plan


def test_as_of_bound_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.quotes_as_of(spark, sf001))
    assert "LessThanOrEqual(file_modified" in plan


def test_windows_are_partitioned(spark, sf001):
    for job in (jobs.daily_returns, jobs.rolling_volatility, jobs.series_returns, jobs.forward_fill):
        plan = _plan(job(spark, sf001))
        for line in plan.splitlines():
            for spec in re.findall(r"windowspecdefinition\(([^,)]*)", line):
                # The first element is a partition column, not a sort key or a bare frame.
                assert " ASC" not in spec and " DESC" not in spec and not spec.startswith("specifiedwindowframe"), spec
        assert "SinglePartition" not in plan


def test_panel_statistics_stay_in_the_jvm(spark, sf001):
    for job in (jobs.target_return_correlation, jobs.rolling_correlation, jobs.summary_stats):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan
