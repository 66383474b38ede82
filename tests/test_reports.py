"""Reports over whole folders of tables, checked on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from comove.plans import jobs

SCHEMAS = {
    "quotes_numeric": "file_path string, file_modified timestamp_ntz, ticker string, quote_date string, adj_close double, "
    "close double, high double, low double, open double, volume long",
    "quotes_text": "file_path string, file_modified timestamp_ntz, date_text string, price string, open string, "
    "high string, low string, vol string, change_pct string",
    "fx_daily": "pair string, rate_time timestamp, rate_open double, rate_high double, rate_low double, rate_close double",
    "index_catalog": "ticker string, index_name string, market_group string, pair string",
    "panels": "panel string, ticker string, role string",
}
START = dt.date(2023, 1, 1)


def _quote(path: str, received: int, day: int, close: float | None):
    return (path, dt.datetime(2024, 1, received), None, str(START + dt.timedelta(days=day)), close, close, close, close, close, 1)


def _folder(spark, path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def wave(spark, tmp_path_factory):
    """A target and a driver with 300 daily closes each."""
    rows = []
    for series, phase in (("uno", 0.0), ("due", 1.0)):
        rows += [_quote(f"raw/{series}/x.csv", 1, i, 100 + 10 * math.sin(i / 9 + phase)) for i in range(300)]
    catalog = [("u", "Uno", "local", None), ("d", "Due", "global", None)]
    panels = [("p", "u", "target"), ("p", "d", "driver")]
    return _folder(spark, tmp_path_factory.mktemp("wave"), quotes_numeric=rows, index_catalog=catalog, panels=panels)


def test_scorecard_counts_every_problem(spark, tmp_path):
    first, second = "raw/uno/a.csv", "raw/uno/b.csv"
    rows = [
        _quote(first, 1, 0, 1.0), _quote(first, 1, 1, 2.0), _quote(first, 1, 2, None), _quote(first, 1, 5, 3.0),
        _quote(second, 2, 0, 1.0), _quote(second, 2, 1, 2.5), _quote("raw/due/a.csv", 1, 0, None),
        _quote("raw/due/old/a.csv", 1, 0, 1.0),
    ]
    rate = (dt.datetime(2023, 1, 3, 9), 1.0, 1.0, 1.0, 1.0)
    folder = _folder(spark, tmp_path, quotes_numeric=rows, fx_daily=[("X", *rate)], index_catalog=[("u", "Uno", "local", "X")])
    found = {r.series: tuple(r)[1:] for r in jobs.series_quality_scorecard(spark, folder).collect()}
    # Days 2 to 4 are filled; the rate starts on the third day, so two days have none.
    assert found == {"uno": (2, 6, 5, 3, 1, 3, 2, True), "due": (1, 1, 0, 0, 0, 0, 0, False)}


def test_quantiles_are_returns_of_the_right_rank(spark, wave):
    closes = np.array([100 + 10 * math.sin(i / 9) for i in range(300)])
    returns = np.sort(np.append(0.0, closes[1:] / closes[:-1] - 1))
    row = jobs.return_quantiles(spark, wave).where("series = 'uno'").first()
    assert row.n == 300
    for name, level in jobs.RETURN_QUANTILES.items():
        assert row[name] == pytest.approx(returns[math.ceil(level * 300) - 1], abs=1e-12)


def test_trend_panel_holds_all_members_side_by_side(spark, wave):
    panel = jobs.measure_panel(spark, wave)
    assert panel.count() == 5 * 300
    row = panel.where("measure = 'close' AND date = '2023-01-01'").first()
    assert row.raw == {"uno": 100.0, "due": pytest.approx(100 + 10 * math.sin(1))}
    low, high = (f(100 + 10 * math.sin(i / 9) for i in range(300)) for f in (min, max))
    assert row.scaled["uno"] == pytest.approx((100 - low) / (high - low))


def test_chronological_evaluation_splits_by_date(spark, wave):
    for row in jobs.gbt_chronological_evaluation(spark, wave).collect():
        assert (row.n_train, row.n_test) == (237, 60)
        assert 0 <= row.mae <= row.rmse < 0.2 and row.r2 > 0.5


def _simple_plan(spark, build) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_panels_and_bars_share_one_reading_of_quotes(spark, wave):
    plan = _simple_plan(spark, lambda: jobs.daily_returns(spark, wave))
    assert "ReusedExchange" in plan
    assert sum("FileScan" in line and "quotes_numeric.parquet" in line for line in plan.splitlines()) == 1


def test_text_numbers_are_not_parsed_again_for_the_filter(spark, wave):
    plan = _simple_plan(spark, lambda: jobs.clean_quotes(spark, wave))
    assert "regexp_extract" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_extract" in line]
