"""IPC code expressions: standardise one token, parse a comma-separated cell.

The standard form is ``G06F 17/30``: section letter, two-digit class,
subclass letter, then optionally a space, the main group without leading
zeros, ``/`` and the subgroup exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxomatch.functions.text import WS, _col, is_missing_code_cell

# One token, white space allowed around every part: letter, one or two
# digits, letter, then optionally an optional '-' and "main/sub" digits.
IPC_TOKEN = (
    f"^{WS}*([A-Z]){WS}*([0-9]{{1,2}}){WS}*([A-Z])"
    f"(?:{WS}*-?{WS}*([0-9]+){WS}*/{WS}*([0-9]+))?{WS}*$"
)


def _parts(c) -> Column:
    """'L|DD|L|main|sub' for a matching token, null otherwise (one regex pass)."""
    token = _col(c)
    return F.when(token.rlike(IPC_TOKEN), F.regexp_replace(token, IPC_TOKEN, "$1|$2|$3|$4|$5"))


def _assemble(p: Column) -> Column:
    """Standard code from the '|'-joined parts of a token."""
    parts = F.split(p, r"\|")
    main = F.regexp_replace(parts[3], "^0+(?=[0-9])", "")
    groups = F.when(parts[3] == "", F.lit("")).otherwise(F.concat(F.lit(" "), main, F.lit("/"), parts[4]))
    return F.concat(parts[0], F.lpad(parts[1], 2, "0"), parts[2], groups)


def normalize_ipc(c) -> Column:
    """Standardise one IPC token, or null when it does not parse.

    Lower-case letters, suffixes such as ``(2006.01)``, a main group without
    ``/`` and any junk all give null. Digits are ASCII only.
    """
    return _assemble(_parts(c))


def split_ipc_cell(c) -> Column:
    """Split a raw IPC cell on ',' only; ``[]`` for a missing cell."""
    return F.when(is_missing_code_cell(c), F.array().cast("array<string>")).otherwise(F.split(_col(c), ",", -1))


def parse_ipc_list(c) -> Column:
    """Valid, distinct standard codes of a raw IPC cell, in first-seen order.

    Only ',' separates codes; a token that fails to parse is dropped. The
    result is never null. Inside array lambdas Spark does not share repeated
    subexpressions, so the token regex runs in its own pass and the code is
    assembled from its result in a second one.
    """
    parts = F.transform(split_ipc_cell(c), _parts)
    codes = F.transform(F.filter(parts, lambda x: x.isNotNull()), _assemble)
    return F.array_distinct(codes)


def code_prefixes(c) -> Column:
    """Every non-empty prefix of a string, shortest first.

    Exploding this turns "code starts with prefix" into an equi-join on the
    prefix, which Spark plans as a hash join instead of a nested loop.
    """
    s = _col(c)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.substring(s, 1, i))


def subclass_of(ipc_list) -> Column:
    """First four characters of the first code of a list, or '' when empty."""
    lst = _col(ipc_list)
    return F.when(F.size(lst) > 0, F.substring(F.element_at(lst, 1), 1, 4)).otherwise(F.lit(""))
