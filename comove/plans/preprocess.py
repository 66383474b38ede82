"""The quote-processing plan: raw vendor rows to processed daily bars.

scan both dialects -> keep complete rows -> one current row per series and date
-> daily calendar fill -> currency conversion.  Filling comes before conversion,
so a filled day is converted with that day's rate.

Shuffles: de-duplication groups by ``(series, date)`` with map-side partial
aggregation, so a series with many refresh files is spread over many tasks;
filling then repartitions the (now at most one per day) rows by series; the
catalog and the rate calendar are broadcast after a size check; scaling and
returns reuse the series partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from comove.operators.calendar import forward_fill
from comove.operators.cleaning import clean_quotes, dedup_quotes
from comove.operators.currency import convert_currency
from comove.schemas import MEASURES
from comove.sources.tables import QuoteTables
from comove.sources.vendor_rows import scan_raw_tree


def raw_quotes(tables: QuoteTables) -> DataFrame:
    """All qualifying vendor rows of both dialects in the canonical layout."""
    return scan_raw_tree(tables.quotes_numeric, tables.quotes_text)


def clean_rows(tables: QuoteTables) -> DataFrame:
    """Complete rows of both dialects, repeats and all deliveries kept."""
    return clean_quotes(raw_quotes(tables))


def current_quotes(tables: QuoteTables) -> DataFrame:
    """One current quote per series and date (latest received file wins)."""
    return dedup_quotes(clean_rows(tables))


def filled_quotes(tables: QuoteTables) -> DataFrame:
    """Current quotes on a daily calendar, with ``is_filled``; not converted."""
    current = current_quotes(tables).select("series", "date", *MEASURES)
    return forward_fill(current)


def processed_bars_with_flags(tables: QuoteTables) -> DataFrame:
    """Processed bars plus ``pair`` and ``is_filled`` for quality reports."""
    return convert_currency(filled_quotes(tables), tables.index_catalog, tables.fx_daily)


def processed_bars(tables: QuoteTables) -> DataFrame:
    """Clean, de-duplicated, filled and converted bars: ``bars`` schema."""
    return processed_bars_with_flags(tables).select("series", "date", *MEASURES)
