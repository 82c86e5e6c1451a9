"""Relational building blocks: filters, top-k, grouped counts, ratios, long-form measures.

Each function returns a lazy DataFrame so Catalyst can push filters and
column pruning into the scan and fuse the projections.  Top-k orderings end
with a unique key so the result never depends on input order; Spark plans
``orderBy().limit(k)`` as a per-partition top-k followed by a merge
(``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_least(df: DataFrame, bounds: Mapping[str, float], strict: bool = False) -> DataFrame:
    """Rows meeting every lower bound (``>=``, or ``>`` when ``strict``); nulls fail."""
    cond = F.lit(True)
    for name, bound in bounds.items():
        cond = cond & ((F.col(name) > F.lit(bound)) if strict else (F.col(name) >= F.lit(bound)))
    return df.where(cond)


def keep_members(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(list(values)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (all rows if fewer)."""
    return df.orderBy(*order).limit(k)


def percent_where(df: DataFrame, predicate: Column, total: str = "rows", hits: str = "hits", prop: str = "prop") -> DataFrame:
    """One row: row count, rows meeting ``predicate`` and their percentage (null for no rows)."""
    counted = df.agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias(hits),
    )
    return counted.select(
        total,
        hits,
        (F.lit(100.0) * F.try_divide(F.col(hits).cast("double"), F.col(total).cast("double"))).alias(prop),
    )


def group_count(df: DataFrame, keys: Sequence[str], counted: str | None = None, name: str = "n") -> DataFrame:
    """Rows (or non-null ``counted`` values) per group, combined map-side before the shuffle."""
    measure = F.count(F.lit(1)) if counted is None else F.count(F.col(counted))
    return df.groupBy(*keys).agg(measure.alias(name))


def ratio_of_sums(df: DataFrame, key: Sequence[str], numerator: str, denominator: str, name: str = "ratio") -> DataFrame:
    """``sum(numerator) / sum(denominator)`` per key in double precision (a ratio of sums)."""
    return df.groupBy(*key).agg(
        F.try_divide(
            F.sum(F.col(numerator).cast("double")), F.sum(F.col(denominator).cast("double"))
        ).alias(name)
    )


def measure_table(
    df: DataFrame,
    dims: Sequence[str],
    measures: Sequence[str],
    measure_col: str = "measure",
    order_col: str = "measure_order",
    value_col: str = "value",
) -> DataFrame:
    """Sum each measure per dimension value, returned in long form.

    ``order_col`` numbers the measures 1, 2, ... in the given order, so a
    chart can sort by dimension and then by measure.
    """
    summed = df.groupBy(*dims).agg(*[F.sum(m).alias(m) for m in measures])
    long = summed.unpivot(list(dims), list(measures), measure_col, value_col)
    order = F.array_position(F.array(*[F.lit(m) for m in measures]), F.col(measure_col)).cast("int")
    return long.select(*dims, measure_col, order.alias(order_col), value_col)


def argmin(df: DataFrame, value: str, tiebreak: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The row with the smallest ``value``; ties go to the smallest ``tiebreak`` columns.

    A single ``min(struct)`` aggregate: partial minimums per partition, one
    row shuffled from each.
    """
    fields = [value, *tiebreak, *[c for c in keep if c not in (value, *tiebreak)]]
    best = df.where(F.col(value).isNotNull()).agg(F.min(F.struct(*fields)).alias("_m"))
    return best.where(F.col("_m").isNotNull()).select(*[F.col("_m")[c].alias(c) for c in fields])


def first_n(df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each key group under ``order`` (all if fewer).

    Spark plans the ``row_number() <= n`` filter as a per-partition group
    limit before the shuffle, so large groups never travel whole.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def above_mean(df: DataFrame, c: Column | str, truncate: bool = True) -> Column:
    """True where ``c`` exceeds the mean of ``c`` over all of ``df``.

    With ``truncate`` each term of the mean is first truncated toward zero to
    an integer.  The mean is a scalar subquery: one aggregate job whose single
    value is inlined, with no join and no unpartitioned window.
    """
    term = _col(c)
    if truncate:
        term = F.when(term < 0, F.ceil(term)).otherwise(F.floor(term))
    mean = df.select(F.avg(term)).scalar()
    return _col(c) > mean


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one."""
    return df.dropDuplicates()


def merge_spellings(df: DataFrame, column: str, merged: str = "merged") -> DataFrame:
    """Each text of ``column`` as stored (``spelling``), what it becomes (``merged``) and its number of ``rows``.

    Texts that are equal without outer white space and in lower case become the
    most frequent of them, outer white space removed; the smallest on ties.  Null
    and blank texts are left out.  Merging the merged texts again changes nothing.
    """
    text = F.regexp_replace(column, r"^\s+|\s+$", "")
    spellings = df.where(text != "").groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    spellings = spellings.withColumn("_text", F.regexp_replace("spelling", r"^\s+|\s+$", ""))
    counted = spellings.groupBy("_text").agg(F.sum("rows").alias("_rows"))
    best = counted.groupBy(F.lower("_text").alias("_normal")).agg(F.min(F.struct(-F.col("_rows"), "_text"))["_text"].alias(merged))
    return spellings.join(best, F.lower("_text") == F.col("_normal")).select("spelling", merged, "rows")
