"""Where a pattern matches in a text, as a Spark SQL expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches are listed in groups of this many, so that the time grows with their number, not with its square.
GROUP = 256
#: So many characters on either side of a match are its surroundings.
AROUND = 80

SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"


def spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Matches that ``keep`` holds for, in order, as :data:`SPANS`.

    The text between matches comes from splitting it at the pattern, so a match
    starts after all pieces and matches before it.  Positions count characters.
    """
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(between.alias("before"), whole.alias("value"), F.slice(between, 2, F.size(between)).alias("after"))
    none = F.array().cast(SPANS)

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"),
            F.right(part["before"], F.lit(AROUND)).alias("before"), F.left(part["after"], F.lit(AROUND)).alias("after"),
        )
        kept = part["value"].isNotNull() & keep(part["value"])
        return F.struct(end.alias("at"), F.when(kept, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def shifted(span: Column, by: Column) -> Column:
        return F.struct(span["kind"].alias("kind"), (span["start"] + by).alias("start"), (span["end"] + by).alias("end"), *[span[n].alias(n) for n in ("value", "before", "after")])

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    # An array of one element gives the parts a name, so they are not worked out again for each group.
    groups = F.flatten(
        F.transform(F.array(parts), lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / GROUP).cast("int")), lambda i: F.aggregate(F.slice(p, i * GROUP + 1, GROUP), start, add)))
    )
    join = lambda seen, g: F.struct(
        (seen["at"] + g["at"]).alias("at"), F.concat(seen["groups"], F.array(F.transform(g["spans"], lambda s: shifted(s, seen["at"])))).alias("groups")
    )
    found = F.aggregate(groups, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("groups")), join, lambda seen: F.flatten(seen["groups"]))
    return F.when(text.rlike(pattern), found).otherwise(none)
