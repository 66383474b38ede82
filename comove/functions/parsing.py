"""Column expressions that read vendor text: numbers, dates and series names.

All parsing is done with built-in Spark SQL functions so that it stays inside
whole-stage code generation; nothing here runs Python per row.  Unreadable
input becomes NULL under both ANSI and non-ANSI settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vendor number after commas and outer white space are removed: optional sign,
# digits with at most one decimal point, optional exponent, optional spaces and
# then a suffix made of letters or percent signs, whose first letter is the second group.
NUMBER_PATTERN = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *%*(\p{L}?)[\p{L}%]*$"

# First letters of a vendor number's suffix that scale it (upper case only), and how.
SUFFIX_LETTERS = "KMB"
SUFFIX_MULTIPLIERS = (1e3, 1e6, 1e9)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space other than the plain space, mapped to spaces before trimming.
OTHER_SPACES = "\t\n\r\f\v"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind.

    Tabs and line breaks become spaces, then ``trim`` removes the outer ones;
    both are plain character operations, cheaper than a regular expression.
    """
    return F.trim(F.translate(_col(c), OTHER_SPACES, " " * len(OTHER_SPACES)))


def number_text(c: Column | str) -> Column:
    """Vendor number text with every comma and the outer white space removed."""
    return strip_space(F.replace(_col(c), F.lit(","), F.lit("")))


def number_from_text(text: Column | str) -> Column:
    """Parse text already passed through :func:`number_text`.

    Text that does not match the number pattern extracts as ``''``, which casts
    to NULL, so one extraction both validates and reads the number.
    """
    text = _col(text)
    number = F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double")
    # The place of the letter in " KMB" picks the factor, so the pattern runs once for it: 0 for
    # other letters and 1 for none leave the number as it is.
    place = F.instr(F.lit(" " + SUFFIX_LETTERS), F.regexp_extract(text, NUMBER_PATTERN, 2))
    scale = F.get(F.array(*[F.lit(m) for m in (1.0, 1.0, *SUFFIX_MULTIPLIERS)]), place)
    return number * scale


def abbreviated_number(c: Column | str) -> Column:
    """Parse vendor number text such as ``1,089.00``, ``950.50K`` or ``-1.5M``.

    Commas are dropped, a leading number is read (sign and exponent allowed) and
    scaled by 1e3, 1e6 or 1e9 when the first suffix letter is ``K``, ``M`` or
    ``B``.  Any other suffix is ignored.  Blank, ``-`` and malformed text such as
    ``1.2.3`` give NULL.
    """
    return number_from_text(number_text(c))


def iso_date_prefix(c: Column | str) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; NULL when unreadable."""
    head = F.substring(_col(c), 1, 10)
    # A cast reads this form several times faster than a date pattern does.
    return F.when(head.rlike(ISO_DATE_PATTERN), head.try_cast("date"))


def us_date(c: Column | str) -> Column:
    """``M/d/yyyy`` text (one or two digit month and day) to a date, else NULL."""
    text = strip_space(c)
    return F.when(text.rlike(US_DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def quote_date(c: Column | str) -> Column:
    """Any vendor date text to a date.

    ``yyyy-MM-dd`` optionally followed by a space or ``T`` and a time (dropped),
    or ``M/d/yyyy``.  Outer white space is ignored; impossible dates give NULL.
    """
    text = strip_space(c)
    iso = F.when(
        text.rlike(ISO_DATE_TIME_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )
    return F.coalesce(iso, us_date(text))


def series_slug(c: Column | str) -> Column:
    """A series folder name from an index display name.

    Letters are lower-cased by Unicode rules and every single space becomes
    ``_``; nothing is trimmed (``S&P 500`` gives ``s&p_500``).
    """
    return F.lower(F.translate(_col(c), " ", "_"))


def not_nan(c: Column | str) -> Column:
    """The value, with NaN turned into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_valid_number(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)
