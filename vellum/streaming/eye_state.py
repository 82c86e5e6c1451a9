"""Scoring of arriving sensor readings with a linear eye-state model that is fitted once.

The model is fitted on the training side of the readings at hand, saved, and
loaded again for every run.  Scoring needs no state, so Spark's file sink is
enough: it records the files of each finished batch, and a run that was stopped
goes on where the last one ended without losing or repeating a row.  Readings with
a missing or spiking channel are set aside in a folder of their own.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.ml import assemble, split_sides
from vellum.plans.eye_state import CHANNELS, LABEL, SPLIT_SEED, fit_linear, is_valid, readings
from vellum.session import fresh_dir
from vellum.sources.catalog import upsert_latest
from vellum.sources.tables import SCHEMAS, table_path

#: Remembers the folder that holds model, progress and results for each source.
RUNS = "eye_state_scoring_runs"
SCORES = "reading_id bigint, side string, eye_closed int, score double, predicted int"


def score_readings(valid: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """The model's value for each valid reading, and that value rounded half to even."""
    scored = model.transform(assemble(split_sides(valid, "reading_id", 0.3, SPLIT_SEED), CHANNELS))
    return scored.select("reading_id", "side", LABEL, F.col("prediction").alias("score"), F.bround("prediction", 0).cast("int").alias("predicted"))


def score_stream(spark: SparkSession, source: str, home: str, files_per_batch: int | None = None) -> None:
    """Score every file of readings in ``source`` that ``home`` does not yet know, then stop.

    ``home`` holds the saved ``model`` and receives ``scores`` and ``set_aside``.
    """
    model = LinearRegressionModel.load(f"{home}/model")
    reader = spark.readStream.schema(SCHEMAS["eeg_readings"]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = reader.parquet(source)
    parts = {"scores": score_readings(arriving.where(is_valid()), model), "set_aside": arriving.where(~is_valid())}
    for name, rows in parts.items():
        sink = rows.writeStream.format("parquet").option("checkpointLocation", f"{home}/progress/{name}")
        sink.trigger(availableNow=True).start(f"{home}/{name}").awaitTermination()


def scoring_home(spark: SparkSession, source: str, data_dir: str) -> str:
    """The folder of earlier runs on ``source``; for the first run, a new one with a fitted model.

    It is recorded only once the model is complete, so a failed fit is done again.
    """
    key = sha1(source.encode()).hexdigest()
    if spark.catalog.tableExists(RUNS):
        known = spark.table(RUNS).where(F.col("source") == key).first()
        if known:
            return known["home"]
    home = fresh_dir(spark, "eye_state_scoring")
    fit_linear(split_sides(readings(spark, data_dir).where(is_valid()), "reading_id", 0.3, SPLIT_SEED).where("side = 'train'")).save(f"{home}/model")
    upsert_latest(spark, spark.createDataFrame([(key, home)], "source string, home string"), RUNS, ["source"], ["home"])
    return home


def eye_state_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear model once, stream all readings of ``data_dir`` through it and return their scores."""
    folder, name = table_path(data_dir, "eeg_readings").rsplit("/", 1)
    # A stream reads a single file only through a pattern; this one matches the exact name.
    source = f"{folder}/{{{name}}}"
    home = scoring_home(spark, source, data_dir)
    score_stream(spark, source, home)
    return spark.read.schema(SCORES).parquet(f"{home}/scores")
