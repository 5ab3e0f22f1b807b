"""Where a pattern matches in a text, in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = "struct<at:int,found:array<struct<start:int,end:int,text:string,before:string,after:string>>>"


def located(text: Column, pattern: str, context: int = 32) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` (never empty ones) as an array of start,
    end (code points, end exclusive), text, and up to ``context`` characters before and after."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern, -1)
    both = F.transform(matches, lambda m, i: F.struct(
        m.alias("text"), F.get(gaps, i).alias("gap"), F.left(F.get(gaps, i + 1), F.lit(context)).alias("after")))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(m["gap"])
        end = start + F.char_length(m["text"])
        span = F.struct(start.alias("start"), end.alias("end"), m["text"].alias("text"),
                        F.right(m["gap"], F.lit(context)).alias("before"), m["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found")).cast(_SPAN)
    empty = F.from_json(F.lit('{"at":0,"found":[]}'), _SPAN)
    return F.aggregate(both, empty, step, lambda state: state["found"])
