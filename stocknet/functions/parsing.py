"""Column expressions that turn exported planning text into typed values.

Every function takes and returns a Spark ``Column`` so the work stays inside
whole-stage code generation; invalid text becomes NULL instead of failing the
job, which matters because the exports are hand-edited and dirty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

QUANTITY_TYPE = DecimalType(18, 3)

# A quantity after locale clean-up: optional minus, digits, at most three decimals.
_QUANTITY_SHAPE = r"^-?[0-9]+(\.[0-9]{1,3})?$"
# A day-first date: one or two digits for day and month, four for the year.
_DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_locale_quantity(text: Column | str) -> Column:
    """Locale quantity text to ``decimal(18,3)``.

    Outer spaces are trimmed, every ``.`` (thousands separator) is removed and
    ``,`` becomes the decimal point, so ``1.200,500`` is 1200.5 and ``1.5`` is 15.
    Anything that is not then a plain decimal with at most three fractional
    digits (``5-``, ``nan``, ``1_0``, blank) is NULL.
    """
    cleaned = F.regexp_replace(F.regexp_replace(F.trim(_col(text)), r"\.", ""), ",", ".")
    return F.when(cleaned.rlike(_QUANTITY_SHAPE), cleaned.try_cast(QUANTITY_TYPE))


def parse_dayfirst_date(text: Column | str) -> Column:
    """Day-first ``d.M.yyyy`` text to a date; impossible or malformed dates are NULL."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_DATE_SHAPE), F.try_to_date(trimmed, "d.M.yyyy"))


def blank_to_null(text: Column | str) -> Column:
    """NULL for NULL, empty or all-space text; the value unchanged otherwise."""
    c = _col(text)
    return F.when(F.trim(c) != "", c)


def pad_key(text: Column | str, width: int) -> Column:
    """Left-pad a key with zeros to ``width``; longer keys are kept whole, blanks become NULL."""
    value = blank_to_null(text)
    return F.when(F.length(value) < width, F.lpad(value, width, "0")).otherwise(value)


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def to_quantity(value: Column | str) -> Column:
    """A numeric column as an exact ``decimal(18,3)``; NULL stays NULL."""
    return _col(value).cast(QUANTITY_TYPE)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
