"""Column expressions for scaling, flags and cleaning.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation next to the scan that feeds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rescale(c: Column | str, domain: tuple[float, float], range_: tuple[float, float]) -> Column:
    """Map ``domain`` linearly onto ``range_`` (which may run backwards); no clamping."""
    d0, d1 = (float(v) for v in domain)
    r0, r1 = (float(v) for v in range_)
    return F.lit(r0) + (_col(c).cast("double") - F.lit(d0)) * F.lit((r1 - r0) / (d1 - d0))


def magnitude(*cols: Column | str) -> Column:
    """Euclidean norm of the given columns."""
    return F.sqrt(sum((_col(c) * _col(c) for c in cols), F.lit(0.0)))


def fill_blank(c: Column | str, value: str = "Unbranded") -> Column:
    """``value`` where the text is null, empty or only white space; otherwise the text unchanged."""
    text = _col(c).cast("string")
    return F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit(value)).otherwise(text)


def flag_above(c: Column | str, threshold: float = 100) -> Column:
    """1 when the value is strictly above ``threshold``; 0 otherwise, nulls included."""
    return F.when(_col(c) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def flag_contains(c: Column | str, keywords: Sequence[str]) -> Column:
    """1 when the text holds any keyword as a case-sensitive substring; 0 otherwise, nulls included."""
    text = _col(c)
    hit = F.lit(False)
    for word in keywords:
        hit = hit | text.contains(word)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))
