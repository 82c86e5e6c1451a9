"""Error metrics of exported regression runs, overall and per held-out fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.evaluation import metric_columns
from vellum.session import fresh_dir
from vellum.sources.delimited import write_delimited
from vellum.sources.tables import read_table

RUN_METRICS = ("mae", "rmse", "rae", "rse", "r2")
FOLD_METRICS = ("mae", "rse")

REGRESSION_EVAL_SQL = """
WITH p AS (SELECT * FROM model_predictions WHERE predicted IS NOT NULL),
fm AS (SELECT run_id, fold, avg(actual) AS m FROM p GROUP BY run_id, fold),
rm AS (SELECT run_id, avg(actual) AS m FROM p GROUP BY run_id),
runs AS (
  SELECT p.run_id, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
         sum(abs(actual - predicted)) / nullif(sum(abs(actual - rm.m)), 0) AS rae,
         sum((actual - predicted) ^ 2) / nullif(sum((actual - rm.m) ^ 2), 0) AS rse
  FROM p JOIN rm ON p.run_id = rm.run_id GROUP BY p.run_id),
folds AS (
  SELECT p.run_id, p.fold, avg(abs(actual - predicted)) AS mae,
         sum((actual - predicted) ^ 2) / nullif(sum((actual - fm.m) ^ 2), 0) AS rse
  FROM p JOIN fm ON p.run_id = fm.run_id AND p.fold = fm.fold GROUP BY p.run_id, p.fold)
SELECT run_id, CAST(NULL AS INTEGER) AS fold, 'mae' AS metric, mae AS value FROM runs UNION ALL
SELECT run_id, NULL, 'rmse', rmse FROM runs UNION ALL
SELECT run_id, NULL, 'rae', rae FROM runs UNION ALL
SELECT run_id, NULL, 'rse', rse FROM runs UNION ALL
SELECT run_id, NULL, 'r2', 1 - rse FROM runs UNION ALL
SELECT run_id, fold, 'mae', mae FROM folds UNION ALL
SELECT run_id, fold, 'rse', rse FROM folds
"""


def metrics_long(predictions: DataFrame, run: str = "run_id", fold: str = "fold", actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """``(run_id, fold, metric, value)``: run-level metrics with a null fold, then per-fold MAE and RSE.

    One pass aggregates (n, sum of actual) per (run, fold); the means per
    fold and per run come from that small table and are joined back, and a
    second pass sums all deviations at once.  Run totals are sums of the
    per-fold sums.
    """
    rows = predictions.where(F.col(predicted).isNotNull()).select(run, fold, actual, predicted)
    fold_stats = rows.groupBy(run, fold).agg(F.count(F.lit(1)).alias("_n"), F.sum(actual).alias("_s"))
    run_stats = fold_stats.groupBy(run).agg((F.sum("_s") / F.sum("_n")).alias("_mr"))
    means = fold_stats.join(run_stats, run).select(run, fold, (F.col("_s") / F.col("_n")).alias("_mf"), "_mr")
    a, p = F.col(actual), F.col(predicted)
    sums = rows.join(means, [run, fold]).groupBy(run, fold).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(a - p)).alias("abs_err"),
        F.sum((a - p) * (a - p)).alias("sq_err"),
        F.sum(F.abs(a - F.col("_mf"))).alias("abs_dev_f"),
        F.sum((a - F.col("_mf")) * (a - F.col("_mf"))).alias("sq_dev_f"),
        F.sum(F.abs(a - F.col("_mr"))).alias("abs_dev_r"),
        F.sum((a - F.col("_mr")) * (a - F.col("_mr"))).alias("sq_dev_r"),
    )
    per_run = sums.groupBy(run).agg(*[F.sum(c).alias(c) for c in ("n", "abs_err", "sq_err", "abs_dev_r", "sq_dev_r")])
    run_m = metric_columns(F.col("n"), F.col("abs_err"), F.col("sq_err"), F.col("abs_dev_r"), F.col("sq_dev_r"))
    fold_m = metric_columns(F.col("n"), F.col("abs_err"), F.col("sq_err"), F.col("abs_dev_f"), F.col("sq_dev_f"))

    def long(df: DataFrame, metrics: dict, names: tuple[str, ...], with_fold: bool) -> DataFrame:
        entries = [F.struct(F.lit(m).alias("metric"), metrics[m].cast("double").alias("value")) for m in names]
        fold_col = F.col(fold).cast("int") if with_fold else F.lit(None).cast("int")
        return df.select(F.col(run).alias("run_id"), fold_col.alias("fold"), F.inline(F.array(*entries)))

    return long(per_run, run_m, RUN_METRICS, False).unionByName(long(sums, fold_m, FOLD_METRICS, True))


def regression_eval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of the exported runs, also written as a two-column delimited file."""
    metrics = metrics_long(read_table(spark, data_dir, "model_predictions"))
    out = f"{fresh_dir(spark, 'regression_eval')}/metrics"
    name = F.concat_ws(
        " ",
        F.concat(F.lit("run"), F.col("run_id").cast("string")),
        F.when(F.col("fold").isNotNull(), F.concat(F.lit("fold"), F.col("fold").cast("string"))),
        F.col("metric"),
    )
    write_delimited(metrics.select(name.alias("parameter"), "value"), out, sep=",", header=True, files=1)
    return metrics
