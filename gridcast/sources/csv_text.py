"""What CSV files of other programs have in common: quotes inside quotes, and values over lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a quoted empty field while reading, so '' and null stay apart.
EMPTY_MARK = "\u0001"

#: A quote inside a quoted value is written twice.
STANDARD_QUOTES = {"quote": '"', "escape": '"'}


def spans_lines(line: str) -> Column:
    """True for a line that opens or closes a quoted value without the other end.

    Where no line of a file does, each of its lines is a whole row.
    """
    return F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1


def without_empty_mark(column: str) -> Column:
    """A text column read with ``emptyValue=EMPTY_MARK``: '' where a field was quoted and empty."""
    value = F.col("`" + column.replace("`", "``") + "`")
    return F.when(value == EMPTY_MARK, F.lit("")).otherwise(value).alias(column)
