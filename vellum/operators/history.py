"""The versions of a record and when each was valid, from the imports that reported it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_versions(imports: DataFrame, key: Sequence[str], at: str, values: Sequence[str]) -> DataFrame:
    """Every import with the version it belongs to: ``version``, ``valid_from`` and ``valid_to``.

    ``imports`` has at most one row for each ``key`` and time ``at``.  An import
    whose ``values`` all equal those of the import before it belongs to the same
    version; nulls equal nulls.  ``valid_to`` is the start of the next version,
    null for the last one.  All frames grow row by row, so the imports of a key
    are sorted and read once for each direction, spilling if they are many.
    """
    forward = Window.partitionBy(*key).orderBy(at)
    backward = Window.partitionBy(*key).orderBy(F.desc(at)).rowsBetween(Window.unboundedPreceding, -1)
    running = forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(*values)
    started = imports.withColumn("_start", F.when(~F.lag(state).over(forward).eqNullSafe(state), F.col(at)))
    return started.select(
        *imports.columns,
        F.count("_start").over(running).cast("int").alias("version"),
        F.max("_start").over(running).alias("valid_from"),
        F.last("_start", ignorenulls=True).over(backward).alias("valid_to"),
    )


def valid_at(history: DataFrame, moment: Column) -> DataFrame:
    """The versions that were valid at ``moment``, at most one for each record."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
