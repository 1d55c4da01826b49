"""Places of pattern matches in a text, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint>>"
#: Matches that are placed in one go. Appending copies a list, so one long list would take quadratic time.
_RUN = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _place(steps: Column) -> Column:
    """Spans of ``steps``, the (gap, size) of each match."""
    last = F.floor((F.size(steps) - 1) / _RUN).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(steps, i * _RUN + 1, F.lit(_RUN)))

    def after(at: Column, run: Column) -> Column:
        def step(state: Column, hit: Column) -> Column:
            begin = state["at"] + hit["gap"]
            end = begin + hit["size"]
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(begin.alias("start"), end.alias("end")))).alias("found"))

        return F.aggregate(run, F.struct(at.alias("at"), F.array().cast(SPANS).alias("found")), step)

    start = F.array(F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("found")))
    placed = F.aggregate(runs, start, lambda done, run: F.concat(done, F.array(after(F.element_at(done, -1)["at"], run))))
    return F.when(F.size(steps) > 0, F.flatten(F.transform(placed, lambda x: x["found"]))).otherwise(F.array().cast(SPANS))


def spans(between: Column, matches: Column) -> Column:
    """(start, end) of every match in code points, end exclusive.

    ``between`` holds the text before each match and after the last one.
    """
    sized = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size")))
    return bound(sized, _place)
