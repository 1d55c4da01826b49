"""Text cleaning expressions shared by titles, designated goods and codes.

Everything here returns a ``Column`` built from JVM-side functions, so the
cleaning runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters the cleaning rules collapse and trim: the
# characters Python's ``str.isspace`` accepts, written as a Java regex class.
WS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Whole values that mean "missing" in free-text cells, compared lower-cased.
MISSING_TEXT = ("", "nan", "none")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space (``WS``) from both ends of a string column."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def collapse_ws(c) -> Column:
    """Turn every maximal run of white space into one space."""
    return F.regexp_replace(_col(c), f"{WS}+", " ")


def clean_text(c) -> Column:
    """Clean a free-text value into single-spaced text.

    Null gives ``''``; a value that is blank, ``nan`` or ``none`` (any case)
    after trimming gives ``''``; otherwise white-space runs become one space
    and both ends are trimmed. Case, punctuation and every other character,
    zero-width spaces included, are kept.
    """
    # After collapsing, each end holds at most one plain space, which trim
    # removes; the collapsed value is shared by the test and the result.
    collapsed = F.trim(collapse_ws(c))
    return F.when(F.lower(collapsed).isin(*MISSING_TEXT), F.lit("")).otherwise(F.coalesce(collapsed, F.lit("")))


def is_missing_code_cell(c) -> Column:
    """True when a code cell is null, blank or ``nan`` in any case."""
    trimmed = strip_ws(c)
    return _col(c).isNull() | (trimmed == "") | (F.lower(trimmed) == "nan")


def safe_name(c) -> Column:
    """Replace every character that is not a Unicode letter or digit by ``_``.

    Used to turn a patent number into a file name.
    """
    return F.regexp_replace(_col(c), r"[^\p{L}\p{N}]", "_")


def text_key(c) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a text: the vector key."""
    return F.sha2(_col(c), 256)
