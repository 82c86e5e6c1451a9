"""Model evaluation: regression error metrics and classification accuracy.

Relative errors compare a model with always predicting the mean of the
actual values over the same rows.  The mean is needed before the deviations
can be summed, so metrics take two passes: one aggregate of per-group sums
(tiny), joined back to the rows, then one aggregate of the deviations.  The
group-level table has one row per group; Spark's adaptive execution
broadcasts it when its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_sums(df: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per group of ``by``: n, sums needed for MAE, RMSE, RAE, RSE and R²."""
    a, p = F.col(actual), F.col(predicted)
    if by:
        means = df.groupBy(*by).agg(F.avg(actual).alias("_m"))
        joined = df.join(means, list(by), "inner")
    else:
        joined = df.withColumn("_m", df.select(F.avg(actual)).scalar())
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(a - p)).alias("abs_err"),
        F.sum((a - p) * (a - p)).alias("sq_err"),
        F.sum(F.abs(a - F.col("_m"))).alias("abs_dev"),
        F.sum((a - F.col("_m")) * (a - F.col("_m"))).alias("sq_dev"),
    )


def metric_columns(n: Column, abs_err: Column, sq_err: Column, abs_dev: Column, sq_dev: Column) -> dict[str, Column]:
    rse = F.try_divide(sq_err, sq_dev)
    return {
        "mae": F.try_divide(abs_err, n.cast("double")),
        "rmse": F.sqrt(F.try_divide(sq_err, n.cast("double"))),
        "rae": F.try_divide(abs_err, abs_dev),
        "rse": rse,
        "r2": F.lit(1.0) - rse,
    }


def accuracy(df: DataFrame, label: str, prediction: str, by: Sequence[str] = (), name: str = "accuracy") -> DataFrame:
    """Share of rows whose prediction equals the label (null predictions count as wrong)."""
    hit = F.coalesce((F.col(prediction).cast("double") == F.col(label).cast("double")), F.lit(False))
    return df.groupBy(*by).agg(F.avg(hit.cast("double")).alias(name))
