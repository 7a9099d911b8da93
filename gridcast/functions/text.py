"""Text cleaning expressions for raw CSV values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a CSV reader with default settings treats as missing.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Thousands separators and units are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading or trailing Unicode whitespace (tabs, no-break and ideographic spaces too).
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The value, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (null for null input)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Read text as a double; null for missing tokens and any non-numeric text.

    The text is checked before casting, so 'NaN', 'Infinity', '1,234.5' or
    '12 MW' never become numbers; nor does one too large for a double.
    """
    c = _col(c)
    number = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def strip_unicode(c: str | Column) -> Column:
    """Remove all leading and trailing Unicode whitespace; inner characters stay."""
    return F.regexp_replace(_col(c).cast("string"), EDGE_WHITESPACE, "")
