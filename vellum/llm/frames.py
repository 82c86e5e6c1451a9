"""Small helpers shared by the text operators: keys, saved intermediate tables, packed numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import fresh_dir

#: Stands for a null id inside the operators, so that such rows are kept and joined like others.
NULL_KEY = -(1 << 63)
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_of(column: str) -> Column:
    """An integer id as a key without nulls."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_KEY))


def id_of(column: str) -> Column:
    """The id that :func:`key_of` made a key of."""
    return F.when(F.col(column) != NULL_KEY, F.col(column))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read a small finished table instead of repeating the work,
    and a lost executor costs nothing of it.  Nothing reads the shuffle files of
    the write again, so Spark is told to delete them at once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(_DELETE_SHUFFLES, "false")
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first, then all second ones, and so on.

    The high bytes of small numbers are zero and lie together, so the
    compression of a shuffle removes them.
    """
    values = np.ascontiguousarray(values, "<i8")
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack` packed."""
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(-1)
