"""Text cleaning expressions for ticket columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: ColumnLike) -> Column:
    """Full Unicode lower case, then strip leading and trailing U+0020.

    Tabs and carriage returns survive; NULL stays NULL.  Spark's ``trim``
    removes only the space character.
    """
    return F.trim(F.lower(_col(c)))


def first_line(c: ColumnLike) -> Column:
    """Text before the first line feed (the whole text if there is none)."""
    return F.substring_index(_col(c), "\n", 1)


def before_parenthesis(c: ColumnLike) -> Column:
    """Text before the first '(' (the whole text if there is none)."""
    return F.substring_index(_col(c), "(", 1)


def strip_whitespace(c: ColumnLike) -> Column:
    """Remove leading and trailing white space of any kind (Unicode)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def space_trim(c: ColumnLike) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(_col(c))


def letters_only(c: ColumnLike) -> Column:
    """Keep Unicode letters only (drops digits, punctuation and spaces)."""
    return F.regexp_replace(_col(c), r"[^\p{L}]", "")


def words(c: ColumnLike) -> Column:
    """Maximal runs of non-white-space characters, as an array."""
    parts = F.split(_col(c), r"(?U)\s+")
    return F.filter(parts, lambda w: w != F.lit(""))


def script_class(c: ColumnLike) -> Column:
    """'telugu' if any character is in U+0C00..U+0C7F, 'latin' if all are
    ASCII, else 'other'."""
    col = _col(c)
    return (F.when(col.rlike(r"[\x{0C00}-\x{0C7F}]"), F.lit("telugu"))
            .when(col.rlike(r"^[\x00-\x7F]*\z"), F.lit("latin"))
            .otherwise(F.lit("other")))


def blank_to_null(c: ColumnLike) -> Column:
    col = _col(c)
    return F.when(col != F.lit(""), col)
