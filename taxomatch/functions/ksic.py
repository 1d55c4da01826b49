"""KSIC expressions: rule patterns, rule cells and catalog codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxomatch.functions.text import WS, _col, is_missing_code_cell, strip_ws

# Codes that one row can hold as an array. A wider range fails the job by name;
# without this check it would take the executor's memory and end it.
ROW_CAPACITY = 4_000_000


def pattern_to_prefix(c) -> Column:
    """Literal prefix of a crosswalk IPC pattern.

    Null gives ''. Otherwise trim white space, drop every trailing '%', then
    drop trailing white space. Inner '%' and '_' are ordinary characters.
    """
    p = F.regexp_replace(F.regexp_replace(strip_ws(c), "%+$", ""), f"{WS}+$", "")
    return F.when(_col(c).isNull(), F.lit("")).otherwise(p)


def split_cell_tokens(c) -> Column:
    """Trimmed, non-empty comma tokens of a KSIC cell; [] for missing cells."""
    toks = F.transform(F.split(strip_ws(c), ",", -1), strip_ws)
    return F.when(is_missing_code_cell(c), F.array().cast("array<string>")).otherwise(F.filter(toks, lambda t: t != ""))


def token_range(t: Column):
    """(a, b, is_digit_range) for a token cut at its first '~'."""
    tilde = F.instr(t, "~")
    a = strip_ws(F.substring(t, 1, tilde - 1))
    b = strip_ws(F.substring(t, tilde + 1, 1 << 30))
    digits = (tilde > 0) & a.rlike("^[0-9]+$") & b.rlike("^[0-9]+$")
    return a, b, digits


def expand_token(t: Column) -> Column:
    """Expand one KSIC token into its codes.

    ``a~b`` with both ends ASCII digits gives every integer from a to b,
    zero-padded to the wider end, and nothing when a > b. Any other token
    is kept whole.
    """
    a, b, digits = token_range(t)
    width = F.greatest(F.length(a), F.length(b))
    lo = F.when(digits, a.cast("decimal(38,0)"))
    hi = F.when(digits, b.cast("decimal(38,0)"))
    seq = F.sequence(lo.cast("bigint"), hi.cast("bigint"))
    padded = F.transform(seq, lambda x: F.lpad(x.cast("string"), width, "0"))
    too_wide = F.raise_error(F.concat(F.lit("KSIC range does not fit in a row: "), t)).cast("array<string>")
    expanded = F.when(lo > hi, F.array().cast("array<string>")).when(hi - lo >= ROW_CAPACITY, too_wide).otherwise(padded)
    return F.when(digits, expanded).otherwise(F.array(t))


def expand_ksic_cell(c) -> Column:
    """Sorted, distinct KSIC prefixes of a cell of values, lists and ranges."""
    sets = F.transform(split_cell_tokens(c), expand_token)
    return F.array_sort(F.array_distinct(F.flatten(sets)))


def reversed_range_count(c) -> Column:
    """Number of digit range tokens a~b of a cell with a > b."""
    def is_reversed(t):
        a, b, digits = token_range(t)
        return digits & (a.cast("decimal(38,0)") > b.cast("decimal(38,0)"))

    return F.size(F.filter(split_cell_tokens(c), is_reversed))


def pad_code(c) -> Column:
    """Zero-padded code string of a numeric KSIC code.

    The number is truncated toward zero and written in decimal, then padded
    with '0' to at least five characters; longer values are kept whole.
    A value that is not a number fails the query.
    """
    n = _col(c).cast("double").cast("bigint")
    digits = F.abs(n).cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(5)), "0")
    neg = F.concat(F.lit("-"), F.lpad(digits, F.greatest(F.length(digits), F.lit(4)), "0"))
    return F.when(n.isNull(), F.lit(None).cast("string")).when(n < 0, neg).otherwise(padded)
