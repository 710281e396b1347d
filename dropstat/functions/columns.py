"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome values as the game records them. Comparison is exact: no case folding or trimming.
WIN = "win"
LOSE = "lose"
DRAW = "draw"
STANDARD_RESULTS = (WIN, LOSE, DRAW)

PLAIN_INTEGER = r"^-?[0-9]+$"


def col_of(name_or_col: str | Column) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def quoted(name: str) -> Column:
    """Refer to a column by its exact name, even when it holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def plain_int(text: str | Column) -> Column:
    """Text as an int when it is a plain decimal integer within int range, else NULL.

    Leading or trailing spaces, fractions, words and out-of-range values all give NULL.
    """
    c = col_of(text)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int"))


def is_plain_int(text: str | Column) -> Column:
    """True when the text is a plain decimal integer that fits an int."""
    return plain_int(text).isNotNull()


def count_where(predicate: Column) -> Column:
    """Number of rows where the predicate is true; 0 when none is."""
    return F.count(F.when(predicate, F.lit(1)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded floating division; NULL instead of an error when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
