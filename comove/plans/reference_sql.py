"""Reference formulations of the jobs in DuckDB SQL, used to test the Spark plans.

Each constant is one self-contained query over views named like the input
tables (``quotes_numeric``, ``quotes_text``, ``fx_daily``, ``index_catalog``,
``panels``).  Where possible the SQL takes a different route from the Spark
code (for example ``ASOF`` joins instead of windows) so that the two checks
are independent.  Floating-point results are compared with a tolerance.
"""

from __future__ import annotations

# --- shared expression builders -------------------------------------------------

_NUMBER = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *([\pL%]*)$"


def _strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _number(expr: str) -> str:
    t = _strip(f"replace({expr}, ',', '')")
    letter = rf"regexp_extract(regexp_extract({t}, '{_NUMBER}', 2), '\pL', 0)"
    return (
        f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN "
        f"TRY_CAST(regexp_extract({t}, '{_NUMBER}', 1) AS DOUBLE) * "
        f"(CASE {letter} WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END) END)"
    )


def _us_date(expr: str) -> str:
    t = _strip(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def _iso_prefix(expr: str) -> str:
    head = f"substr({expr}, 1, 10)"
    return f"(CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({head} AS DATE) END)"


def _nan_null(col: str) -> str:
    # isfinite is false for NaN (and for infinities, which the inputs do not hold).
    return f"(CASE WHEN isfinite({col}) THEN {col} END)"


_QUALIFYING = r"regexp_matches(file_path, '^raw/[^/]+/[^/]+\.csv$')"
_SERIES = "split_part(file_path, '/', 2)"
_SLUG = "lower(replace(index_name, ' ', '_'))"

# --- common table expressions -----------------------------------------------------

RAW_ROWS_CTE = f"""
raw_numeric AS (
  SELECT {_SERIES} AS series, 'numeric' AS dialect, file_path, file_modified,
         {_iso_prefix('quote_date')} AS date,
         {_nan_null('open')} AS open, {_nan_null('high')} AS high, {_nan_null('low')} AS low,
         {_nan_null('close')} AS close, CAST(volume AS DOUBLE) AS volume
  FROM quotes_numeric WHERE {_QUALIFYING}
),
raw_text AS (
  SELECT {_SERIES} AS series, 'text' AS dialect, file_path, file_modified,
         {_us_date('date_text')} AS date,
         {_number('open')} AS open, {_number('high')} AS high, {_number('low')} AS low,
         {_number('price')} AS close, {_number('vol')} AS volume
  FROM quotes_text WHERE {_QUALIFYING}
),
raw_rows AS (SELECT * FROM raw_numeric UNION ALL SELECT * FROM raw_text),
clean_rows AS (
  SELECT * FROM raw_rows
  WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
)"""

DEDUP_CTE = """
dedup AS (
  SELECT series, date, open, high, low, close, volume,
         file_path AS source_file, file_modified AS source_modified
  FROM clean_rows
  QUALIFY row_number() OVER (
    PARTITION BY series, date
    ORDER BY file_modified DESC, file_path DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) = 1
)"""

FILLED_CTE = """
span AS (SELECT series, min(date) AS lo, max(date) AS hi FROM dedup GROUP BY series),
days AS (
  SELECT series, CAST(d AS DATE) AS date
  FROM span, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d)
),
filled AS (
  SELECT days.series, days.date, d.open, d.high, d.low, d.close, d.volume,
         d.date <> days.date AS is_filled
  FROM days ASOF LEFT JOIN dedup d ON days.series = d.series AND days.date >= d.date
)"""


def _rate_cte(rate: str) -> str:
    return f"""
valid_{rate} AS (
  SELECT pair, CAST(rate_time AS DATE) AS date, arg_max({rate}, rate_time) AS v
  FROM fx_daily WHERE isfinite({rate})
  GROUP BY 1, 2
)"""


_RATES = ("rate_open", "rate_high", "rate_low", "rate_close")

PROCESSED_CTE = (
    ",".join(_rate_cte(r) for r in _RATES)
    + f""",
pairs AS (
  SELECT {_SLUG} AS series, min(pair) AS pair FROM index_catalog
  WHERE pair IS NOT NULL GROUP BY 1
),
with_pair AS (SELECT f.*, p.pair FROM filled f LEFT JOIN pairs p USING (series)),
conv AS (
  SELECT w.*, o.v AS r_open, h.v AS r_high, l.v AS r_low, c.v AS r_close
  FROM with_pair w
  ASOF LEFT JOIN valid_rate_open o ON w.pair = o.pair AND w.date >= o.date
  ASOF LEFT JOIN valid_rate_high h ON w.pair = h.pair AND w.date >= h.date
  ASOF LEFT JOIN valid_rate_low l ON w.pair = l.pair AND w.date >= l.date
  ASOF LEFT JOIN valid_rate_close c ON w.pair = c.pair AND w.date >= c.date
),
processed AS (
  SELECT series, date,
         CASE WHEN pair IS NULL THEN open ELSE open * r_open END AS open,
         CASE WHEN pair IS NULL THEN high ELSE high * r_high END AS high,
         CASE WHEN pair IS NULL THEN low ELSE low * r_low END AS low,
         CASE WHEN pair IS NULL THEN close ELSE close * r_close END AS close,
         volume, pair, is_filled
  FROM conv
)"""
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# --- per-query reference SQL ------------------------------------------------------

SCAN_RAW_TREE_SQL = _with(RAW_ROWS_CTE) + """
SELECT series, dialect, file_path, file_modified, date, open, high, low, close, volume FROM raw_rows"""

CLEAN_QUOTES_SQL = _with(RAW_ROWS_CTE) + """
SELECT series, dialect, file_path, file_modified, date, open, high, low, close, volume FROM clean_rows"""

DEDUP_QUOTES_SQL = _with(RAW_ROWS_CTE, DEDUP_CTE) + "\nSELECT * FROM dedup"

FORWARD_FILL_SQL = _with(RAW_ROWS_CTE, DEDUP_CTE, FILLED_CTE) + "\nSELECT * FROM filled"

PREPROCESS_QUOTES_SQL = _with(RAW_ROWS_CTE, DEDUP_CTE, FILLED_CTE, PROCESSED_CTE) + """
SELECT series, date, open, high, low, close, volume FROM processed"""

SERIES_RETURNS_CTE = """
series_returns AS (
  SELECT series, date,
         CASE WHEN lag(date) OVER w IS NULL THEN 0.0
              WHEN lag(close) OVER w = 0 THEN NULL
              ELSE close / lag(close) OVER w - 1 END AS ret
  FROM processed WINDOW w AS (PARTITION BY series ORDER BY date)
)"""

TOP_CORRELATED_SERIES_SQL = _with(RAW_ROWS_CTE, DEDUP_CTE, FILLED_CTE, PROCESSED_CTE, SERIES_RETURNS_CTE) + """,
pair_stats AS (
  SELECT a.series AS series, b.series AS partner, count(*) AS n,
         covar_samp(a.ret, b.ret) AS cv, stddev_samp(a.ret) AS sa, stddev_samp(b.ret) AS sb
  FROM series_returns a JOIN series_returns b ON a.date = b.date AND a.series <> b.series
  WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
  GROUP BY 1, 2
),
usable AS (SELECT series, partner, n, cv / (sa * sb) AS corr FROM pair_stats WHERE n >= 250 AND sa > 0 AND sb > 0)
SELECT series, CAST(rank AS INTEGER) AS rank, partner, n, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY corr DESC, partner ASC) AS rank FROM usable
) WHERE rank <= 5"""

# --- panels ---------------------------------------------------------------------

PANEL_CTE = f"""
member_rows AS (SELECT DISTINCT panel, ticker, role FROM panels),
catalog_names AS (SELECT ticker, {_SLUG} AS series FROM index_catalog),
with_bars AS (SELECT DISTINCT series FROM processed),
candidates AS (
  SELECT m.panel, c.series, m.role FROM member_rows m JOIN catalog_names c USING (ticker)
  WHERE c.series IN (SELECT series FROM with_bars)
),
usable_panels AS (
  SELECT panel FROM candidates GROUP BY panel
  HAVING sum(CASE WHEN role = 'target' THEN 1 ELSE 0 END) = 1
     AND sum(CASE WHEN role <> 'target' THEN 1 ELSE 0 END) >= 1
),
members AS (
  SELECT panel, series, role = 'target' AS is_target, count(*) OVER (PARTITION BY panel) AS n_series
  FROM candidates WHERE panel IN (SELECT panel FROM usable_panels)
),
member_bars AS (
  SELECT m.panel, m.series, m.is_target, m.n_series, p.date, p.open, p.high, p.low, p.close, p.volume
  FROM members m JOIN processed p USING (series)
  WHERE p.open IS NOT NULL AND p.high IS NOT NULL AND p.low IS NOT NULL
    AND p.close IS NOT NULL AND p.volume IS NOT NULL
),
aligned AS (
  SELECT panel, date, any_value(n_series) AS n_series FROM member_bars
  GROUP BY panel, date HAVING count(*) = any_value(n_series)
),
aligned_bars AS (SELECT b.* FROM member_bars b JOIN aligned a USING (panel, date)),
panel_returns AS (
  SELECT panel, series, is_target, date,
         CASE WHEN lag(close) OVER w IS NULL THEN 0.0
              WHEN lag(close) OVER w = 0 THEN NULL
              ELSE (close - lag(close) OVER w) / lag(close) OVER w END AS ret
  FROM aligned_bars WINDOW w AS (PARTITION BY panel, series ORDER BY date)
),
driver_target AS (
  SELECT d.panel, d.series, t.series AS target, d.date, d.ret AS x, t.ret AS y
  FROM panel_returns d JOIN panel_returns t ON d.panel = t.panel AND d.date = t.date
  WHERE NOT d.is_target AND t.is_target
)"""

_PANEL = (RAW_ROWS_CTE, DEDUP_CTE, FILLED_CTE, PROCESSED_CTE, PANEL_CTE)


def _corr(x: str, y: str) -> str:
    return (
        f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
        f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END"
    )


ALIGN_SERIES_SQL = _with(*_PANEL) + """
SELECT panel, date, CAST(n_series AS INTEGER) AS n_series FROM aligned"""

DAILY_RETURNS_SQL = _with(*_PANEL) + """
SELECT panel, series, is_target, date, ret FROM panel_returns"""

PREPARE_MODEL_RETURNS_SQL = _with(*_PANEL) + """
SELECT panel, series, date, 300 * ret AS r FROM (
  SELECT *, row_number() OVER (PARTITION BY panel, series ORDER BY date) AS pos FROM panel_returns
) WHERE pos > 1"""

TARGET_RETURN_CORRELATION_SQL = _with(*_PANEL) + f"""
SELECT panel, series, count(*) AS n, {_corr('x', 'y')} AS corr
FROM driver_target WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY panel, series"""

LEAD_LAG_CORRELATION_SQL = _with(*_PANEL) + f""",
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY panel, series ORDER BY date) AS i FROM panel_returns
),
shifted AS (
  SELECT d.panel, d.series AS driver, CAST(k AS INTEGER) AS lag, d.ret AS x, t.ret AS y
  FROM positioned d CROSS JOIN range(0, 6) r(k)
  JOIN positioned t ON t.panel = d.panel AND t.is_target AND t.i = d.i + k
  WHERE NOT d.is_target
)
SELECT panel, driver, lag, count(*) AS n, {_corr('x', 'y')} AS corr
FROM shifted WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY panel, driver, lag"""

CORRELATION_MATRIX_SQL = _with(*_PANEL) + f""",
upper_pairs AS (
  SELECT a.panel, a.series AS series_a, b.series AS series_b, count(*) AS n,
         {_corr('a.close', 'b.close')} AS corr
  FROM aligned_bars a JOIN aligned_bars b ON a.panel = b.panel AND a.date = b.date AND a.series < b.series
  GROUP BY 1, 2, 3
)
SELECT panel, series_a, series_b, n, corr FROM upper_pairs
UNION ALL SELECT panel, series_b, series_a, n, corr FROM upper_pairs
UNION ALL SELECT panel, series, series, count(*), 1.0 FROM aligned_bars GROUP BY panel, series"""

ROLLING_CORRELATION_SQL = _with(*_PANEL) + """
SELECT panel, series, date,
       CASE WHEN count(*) OVER w = 30 AND count(x) OVER w = 30 AND count(y) OVER w = 30
             AND stddev_samp(x) OVER w > 0 AND stddev_samp(y) OVER w > 0
            THEN covar_samp(x, y) OVER w / (stddev_samp(x) OVER w * stddev_samp(y) OVER w) END AS corr
FROM driver_target
WINDOW w AS (PARTITION BY panel, series ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

ROLLING_VOLATILITY_SQL = _with(*_PANEL) + """
SELECT panel, series, date,
       CASE WHEN row_number() OVER o >= 700 THEN stddev_samp(open) OVER w END AS open_vol,
       CASE WHEN row_number() OVER o >= 700 THEN stddev_samp(high) OVER w END AS high_vol,
       CASE WHEN row_number() OVER o >= 700 THEN stddev_samp(low) OVER w END AS low_vol,
       CASE WHEN row_number() OVER o >= 700 THEN stddev_samp(close) OVER w END AS close_vol,
       CASE WHEN row_number() OVER o >= 700 THEN stddev_samp(volume) OVER w END AS volume_vol
FROM aligned_bars
WINDOW o AS (PARTITION BY panel, series ORDER BY date),
       w AS (PARTITION BY panel, series ORDER BY date ROWS BETWEEN 699 PRECEDING AND CURRENT ROW)"""

SUMMARY_STATS_SQL = _with(*_PANEL) + """,
long_values AS (
  UNPIVOT (SELECT panel, series, date, open, high, low, close, volume FROM aligned_bars)
  ON open, high, low, close, volume INTO NAME measure VALUE value
),
centred AS (
  SELECT *, value - avg(value) OVER (PARTITION BY panel, series, measure) AS d FROM long_values
)
SELECT panel, series, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max,
       CASE WHEN avg(d * d) > 0 THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skewness
FROM centred GROUP BY panel, series, measure"""

RETURN_HISTOGRAM_SQL = _with(*_PANEL) + """,
present AS (SELECT panel, series, ret FROM panel_returns WHERE ret IS NOT NULL),
bounds AS (SELECT panel, series, min(ret) AS lo, max(ret) AS hi FROM present GROUP BY 1, 2),
binned AS (
  SELECT p.panel, p.series,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((p.ret - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER) + 1, 20) END AS bin
  FROM present p JOIN bounds b USING (panel, series)
),
counts AS (SELECT panel, series, bin, count(*) AS c FROM binned GROUP BY 1, 2, 3),
grid AS (
  SELECT panel, series, lo, hi, CAST(k AS INTEGER) AS bin
  FROM bounds, LATERAL (SELECT unnest(generate_series(1, CASE WHEN hi = lo THEN 1 ELSE 20 END)) AS k)
)
SELECT g.panel, g.series, g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * ((g.hi - g.lo) / 20) END AS bin_lo,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 20) END AS bin_hi,
       coalesce(c.c, 0) AS count
FROM grid g LEFT JOIN counts c USING (panel, series, bin)"""

# --- per-series processed queries -----------------------------------------------------

SCALED_CTE = """
scaled AS (
  SELECT series, date, open, high, low, close, volume,
         CASE WHEN close IS NULL THEN NULL WHEN max(close) OVER s = min(close) OVER s THEN 0.5
              ELSE (close - min(close) OVER s) / (max(close) OVER s - min(close) OVER s) END AS scaled_close,
         CASE WHEN high IS NULL THEN NULL WHEN max(high) OVER s = min(high) OVER s THEN 0.5
              ELSE (high - min(high) OVER s) / (max(high) OVER s - min(high) OVER s) END AS scaled_high,
         CASE WHEN low IS NULL THEN NULL WHEN max(low) OVER s = min(low) OVER s THEN 0.5
              ELSE (low - min(low) OVER s) / (max(low) OVER s - min(low) OVER s) END AS scaled_low,
         CASE WHEN open IS NULL THEN NULL WHEN max(open) OVER s = min(open) OVER s THEN 0.5
              ELSE (open - min(open) OVER s) / (max(open) OVER s - min(open) OVER s) END AS scaled_open,
         CASE WHEN volume IS NULL THEN NULL WHEN max(volume) OVER s = min(volume) OVER s THEN 0.5
              ELSE (volume - min(volume) OVER s) / (max(volume) OVER s - min(volume) OVER s) END AS scaled_volume
  FROM processed WINDOW s AS (PARTITION BY series)
)"""

_PROCESSED = (RAW_ROWS_CTE, DEDUP_CTE, FILLED_CTE, PROCESSED_CTE)

MIN_MAX_SCALE_SQL = _with(*_PROCESSED, SCALED_CTE) + """
SELECT series, date, scaled_close, scaled_high, scaled_low, scaled_open, scaled_volume FROM scaled"""

DESCRIBE_SERIES_SQL = _with(*_PROCESSED, SCALED_CTE) + """,
long_values AS (
  UNPIVOT (SELECT * FROM scaled)
  ON open, high, low, close, volume, scaled_close, scaled_high, scaled_low, scaled_open, scaled_volume
  INTO NAME measure VALUE value
)
SELECT series, measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM long_values GROUP BY series, measure"""

SERIES_RETURNS_SQL = _with(*_PROCESSED, SERIES_RETURNS_CTE) + """
SELECT series, date, ret FROM series_returns"""

CALENDAR_FEATURES_SQL = _with(*_PROCESSED) + """
SELECT series, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week
FROM processed"""

PREVIEW_SQL = _with(*_PROCESSED) + """
SELECT series, CAST(pos AS INTEGER) AS pos, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY date) AS pos FROM processed
) WHERE pos <= 5"""

CONVERT_CURRENCY_SQL = _with(*_PROCESSED) + """
SELECT series, pair, date, open, high, low, close, volume FROM processed WHERE pair IS NOT NULL"""

# --- cleaning and delivery queries ------------------------------------------------------

DATE_BOUNDS_SQL = _with(RAW_ROWS_CTE) + """
SELECT series, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates,
       count(*) AS n_rows
FROM clean_rows GROUP BY series"""

REVISION_LOG_SQL = _with(RAW_ROWS_CTE, DEDUP_CTE) + """,
grouped AS (
  SELECT series, date, count(DISTINCT file_path) AS n_files,
         count(DISTINCT (open, high, low, close, volume)) AS n_versions,
         first(close ORDER BY file_modified, file_path, close) AS first_close
  FROM clean_rows GROUP BY series, date
)
SELECT g.series, g.date, g.n_files, g.n_versions, g.first_close, d.close AS current_close
FROM grouped g JOIN dedup d USING (series, date)
WHERE g.n_files > 1 AND g.n_versions > 1"""

QUOTES_AS_OF_SQL = _with(RAW_ROWS_CTE) + """
SELECT series, date, open, high, low, close, volume,
       file_path AS source_file, file_modified AS source_modified
FROM clean_rows WHERE file_modified <= TIMESTAMP '2024-03-01 00:00:00'
QUALIFY row_number() OVER (
  PARTITION BY series, date
  ORDER BY file_modified DESC, file_path DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) = 1"""

CALENDAR_GAPS_SQL = _with(RAW_ROWS_CTE, DEDUP_CTE) + """
SELECT series, CAST(date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(next_date - date - 1 AS INTEGER) AS days
FROM (SELECT series, date, lead(date) OVER (PARTITION BY series ORDER BY date) AS next_date FROM dedup)
WHERE next_date - date > 1"""

FX_RATE_CALENDAR_SQL = "WITH " + ",".join(_rate_cte(r) for r in _RATES) + """,
firsts AS (SELECT pair, CAST(min(rate_time) AS DATE) AS first FROM fx_daily GROUP BY pair),
days AS (
  SELECT pair, CAST(d AS DATE) AS date
  FROM firsts, LATERAL (SELECT unnest(generate_series(first, DATE '2023-12-31', INTERVAL 1 DAY)) AS d)
)
SELECT d.pair, d.date, o.v AS rate_open, h.v AS rate_high, l.v AS rate_low, c.v AS rate_close
FROM days d
ASOF LEFT JOIN valid_rate_open o ON d.pair = o.pair AND d.date >= o.date
ASOF LEFT JOIN valid_rate_high h ON d.pair = h.pair AND d.date >= h.date
ASOF LEFT JOIN valid_rate_low l ON d.pair = l.pair AND d.date >= l.date
ASOF LEFT JOIN valid_rate_close c ON d.pair = c.pair AND d.date >= c.date"""

FX_COVERAGE_SQL = _with(*_PROCESSED) + """,
close_dates AS (SELECT pair, date AS rate_date FROM valid_rate_close),
usage AS (
  SELECT f.series, f.pair, f.date, c.rate_date
  FROM with_pair f ASOF LEFT JOIN close_dates c ON f.pair = c.pair AND f.date >= c.rate_date
  WHERE f.pair IS NOT NULL
)
SELECT u.series, any_value(u.pair) AS pair, count(*) AS days,
       count(*) FILTER (WHERE u.rate_date IS NULL) AS days_without_rate,
       count(*) FILTER (WHERE u.rate_date < u.date) AS stale_days,
       (SELECT min(rate_date) FROM close_dates c WHERE c.pair = any_value(u.pair)) AS first_rate_date
FROM usage u GROUP BY u.series"""

# --- vendor rows ------------------------------------------------------------------

SCAN_NUMERIC_QUOTES_SQL = f"""
SELECT {_SERIES} AS series, file_path, file_modified, {_iso_prefix('quote_date')} AS date,
       {_nan_null('adj_close')} AS adj_close, {_nan_null('close')} AS close, {_nan_null('high')} AS high,
       {_nan_null('low')} AS low, {_nan_null('open')} AS open, CAST(volume AS DOUBLE) AS volume
FROM quotes_numeric WHERE {_QUALIFYING}"""

SCAN_TEXT_QUOTES_SQL = _with(RAW_ROWS_CTE) + """
SELECT series, file_path, file_modified, date, open, high, low, close, volume FROM raw_text"""

SERIES_SLUG_SQL = f"SELECT ticker, index_name, {_SLUG} AS series FROM index_catalog"

PARSE_ABBREVIATED_NUMBER_SQL = f"""
SELECT raw, {_number('raw')} AS value FROM (
  SELECT DISTINCT unnest([price, open, high, low, vol]) AS raw FROM quotes_text
) WHERE raw IS NOT NULL"""

PARSE_QUOTE_DATES_SQL = f"""
SELECT raw, coalesce(
  CASE WHEN regexp_matches({_strip('raw')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$')
       THEN TRY_CAST(substr({_strip('raw')}, 1, 10) AS DATE) END,
  {_us_date('raw')}) AS date
FROM (SELECT quote_date AS raw FROM quotes_numeric UNION SELECT date_text FROM quotes_text)
WHERE raw IS NOT NULL"""

CATALOG_COVERAGE_SQL = f"""
WITH folders AS (
  SELECT {_SERIES} AS series, count(DISTINCT file_path) AS files FROM (
    SELECT file_path FROM quotes_numeric UNION ALL SELECT file_path FROM quotes_text
  ) WHERE {_QUALIFYING} GROUP BY 1
),
names AS (SELECT {_SLUG} AS series, ticker, market_group, pair FROM index_catalog)
SELECT coalesce(n.series, f.series) AS series, n.ticker, n.market_group, n.pair,
       CASE WHEN n.ticker IS NULL THEN 'no_catalog' WHEN f.files IS NULL THEN 'no_files' ELSE 'ok' END AS status,
       coalesce(f.files, 0) AS files
FROM names n FULL OUTER JOIN folders f USING (series)"""

# --- ingestion, validation and quarantine -------------------------------------------

INGEST_QUOTES_SQL = f"""
WITH rows AS (
  SELECT ticker, file_modified, file_path, {_iso_prefix('quote_date')} AS date,
         {_nan_null('adj_close')} AS adj_close, {_nan_null('close')} AS close, {_nan_null('high')} AS high,
         {_nan_null('low')} AS low, {_nan_null('open')} AS open, CAST(volume AS DOUBLE) AS volume
  FROM quotes_numeric WHERE ticker IS NOT NULL
),
latest AS (
  SELECT * FROM rows WHERE date >= DATE '2010-01-01' AND date < DATE '2023-12-31'
  QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY file_modified DESC, file_path DESC, adj_close DESC NULLS LAST, close DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1
)
SELECT l.ticker, c.index_name, {_SLUG} AS series, l.date, l.adj_close, l.close, l.high, l.low, l.open, l.volume
FROM latest l JOIN index_catalog c USING (ticker)"""


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR {_strip(expr)} = '')"


_NUMERIC_FILES = f"""
SELECT file_path, {_SERIES} AS series, 'numeric' AS dialect, NOT {_QUALIFYING} AS ignored,
       max(file_modified) AS file_modified, count(*) AS rows,
       count(*) - count(DISTINCT (file_path, file_modified, ticker, quote_date, adj_close, close, high, low, open, volume))
         AS repeated_rows,
       count(*) FILTER (WHERE {_iso_prefix('quote_date')} IS NULL OR NOT isfinite(open) OR NOT isfinite(high)
                          OR NOT isfinite(low) OR NOT isfinite(close) OR open IS NULL OR high IS NULL
                          OR low IS NULL OR close IS NULL OR volume IS NULL) AS incomplete_rows,
       count(*) FILTER (WHERE NOT {_blank('quote_date')} AND {_iso_prefix('quote_date')} IS NULL) AS malformed_values,
       count(*) FILTER (WHERE isfinite(high) AND isfinite(low) AND high < low) AS high_below_low,
       count(*) FILTER (WHERE isfinite(close) AND close <= 0) AS nonpositive_close,
       min({_iso_prefix('quote_date')}) AS first_date, max({_iso_prefix('quote_date')}) AS last_date
FROM quotes_numeric GROUP BY file_path"""

_TEXT_FILES = f"""
SELECT file_path, {_SERIES} AS series, 'text' AS dialect, NOT {_QUALIFYING} AS ignored,
       max(file_modified) AS file_modified, count(*) AS rows,
       count(*) - count(DISTINCT (file_path, file_modified, date_text, price, open, high, low, vol, change_pct))
         AS repeated_rows,
       count(*) FILTER (WHERE {_us_date('date_text')} IS NULL OR {_number('open')} IS NULL
                          OR {_number('high')} IS NULL OR {_number('low')} IS NULL
                          OR {_number('price')} IS NULL OR {_number('vol')} IS NULL) AS incomplete_rows,
       sum((CASE WHEN NOT {_blank('date_text')} AND {_us_date('date_text')} IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN NOT {_blank('open')} AND {_number('open')} IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN NOT {_blank('high')} AND {_number('high')} IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN NOT {_blank('low')} AND {_number('low')} IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN NOT {_blank('price')} AND {_number('price')} IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN NOT {_blank('vol')} AND {_number('vol')} IS NULL THEN 1 ELSE 0 END)) AS malformed_values,
       count(*) FILTER (WHERE {_number('high')} < {_number('low')}) AS high_below_low,
       count(*) FILTER (WHERE {_number('price')} <= 0) AS nonpositive_close,
       min({_us_date('date_text')}) AS first_date, max({_us_date('date_text')}) AS last_date
FROM quotes_text GROUP BY file_path"""

VALIDATE_QUOTE_FILES_SQL = f"""
SELECT file_path, series, dialect, ignored, file_modified, rows, repeated_rows, incomplete_rows,
       CAST(malformed_values AS BIGINT) AS malformed_values, high_below_low, nonpositive_close, first_date, last_date
FROM ({_NUMERIC_FILES} UNION ALL {_TEXT_FILES})"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT file_path, series, dialect, raw_date, reason FROM (
  SELECT file_path, {_SERIES} AS series, 'numeric' AS dialect, quote_date AS raw_date,
         CASE WHEN {_iso_prefix('quote_date')} IS NULL THEN 'bad_date'
              WHEN NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close))
                   OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                THEN 'missing_value' END AS reason
  FROM quotes_numeric WHERE {_QUALIFYING}
  UNION ALL
  SELECT file_path, {_SERIES}, 'text', date_text,
         CASE WHEN {_us_date('date_text')} IS NULL THEN 'bad_date'
              WHEN {_blank('open')} OR {_blank('high')} OR {_blank('low')} OR {_blank('price')} OR {_blank('vol')}
                THEN 'missing_value'
              WHEN {_number('open')} IS NULL OR {_number('high')} IS NULL OR {_number('low')} IS NULL
                   OR {_number('price')} IS NULL OR {_number('vol')} IS NULL THEN 'bad_number' END
  FROM quotes_text WHERE {_QUALIFYING}
) WHERE reason IS NOT NULL"""

# --- model rows -----------------------------------------------------------------

LAG_ROWS_CTE = """
flagged AS (
  SELECT series, date, scaled_close,
         scaled_close IS NOT NULL AND scaled_high IS NOT NULL AND scaled_low IS NOT NULL
           AND scaled_open IS NOT NULL AND scaled_volume IS NOT NULL AS complete,
         row_number() OVER (PARTITION BY series ORDER BY date) AS pos
  FROM scaled
),
lag_rows AS (
  SELECT series, date, scaled_close AS label,
         lag(scaled_close, 3) OVER w AS lag3_close,
         lag(complete, 1) OVER w AND lag(complete, 2) OVER w AND lag(complete, 3) OVER w AS lags_complete,
         pos
  FROM flagged WINDOW w AS (PARTITION BY series ORDER BY date)
),
training AS (
  SELECT series, date, label, lag3_close,
         CASE WHEN ('0x' || substr(md5('42|' || series || '|' || strftime(date, '%Y-%m-%d')), 1, 8))::UBIGINT
                   < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split
  FROM lag_rows WHERE pos > 3 AND label IS NOT NULL AND lags_complete
)"""

TRAIN_TEST_SPLIT_SQL = _with(*_PROCESSED, SCALED_CTE, LAG_ROWS_CTE) + """
SELECT series, date, split FROM training"""

REGRESSION_METRICS_SQL = _with(*_PROCESSED, SCALED_CTE, LAG_ROWS_CTE) + """
SELECT series, count(*) AS n, sqrt(avg((label - lag3_close) ^ 2)) AS rmse, avg(abs(label - lag3_close)) AS mae,
       CASE WHEN sum((label - m) ^ 2) > 0 THEN 1 - sum((label - lag3_close) ^ 2) / sum((label - m) ^ 2) END AS r2
FROM (SELECT *, avg(label) OVER (PARTITION BY series) AS m FROM training WHERE split = 'test')
GROUP BY series"""

# --- fixed-parameter volatility recursions ------------------------------------------

GARCH_VARIANCE_AT_PARAMS_SQL = "WITH RECURSIVE " + ",".join(_PANEL) + """,
model_rows AS (
  SELECT panel, series, date, 300 * ret AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY panel, series ORDER BY date) AS pos FROM panel_returns
  ) WHERE pos > 1 AND ret IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY panel, series ORDER BY date) AS k,
         count(*) OVER (PARTITION BY panel, series) AS n,
         var_samp(r) OVER (PARTITION BY panel, series) AS v
  FROM model_rows
),
filter_path(panel, series, k, date, r, n, h) AS (
  SELECT panel, series, k, date, r, n, v FROM numbered WHERE k = 1
  UNION ALL
  SELECT m.panel, m.series, m.k, m.date, m.r, m.n, 0.1 + 0.1 * p.r * p.r + 0.8 * p.h
  FROM filter_path p JOIN numbered m ON m.panel = p.panel AND m.series = p.series AND m.k = p.k + 1
)
SELECT panel, series, date, r AS e, CASE WHEN n >= 2 THEN h END AS h,
       CASE WHEN n >= 2 THEN r / sqrt(h) END AS z
FROM filter_path"""
