"""Declared schemas of the input tables and a validating Parquet scan.

Every job reads its inputs through :func:`read_table`, which compares the
file's schema with the declared one before any data moves and, for columns
declared NOT NULL, fails the task that meets a null instead of passing it on.
Only the columns a job selects are read: validation is a per-column
projection, so Parquet column pruning still reaches the scan, and filters on
nullable columns are still pushed into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RESULT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
    ]
)


def _schema(spec: list[tuple[str, T.DataType, bool]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in spec])


_L, _I, _S, _D, _F, _B, _TS = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DoubleType(),
    T.FloatType(),
    T.BooleanType(),
    T.TimestampType(),
)

SCHEMAS: dict[str, T.StructType] = {
    "films": _schema(
        [
            ("film_id", _L, False),
            ("title", _S, True),
            ("score", _L, True),
            ("release_year", _I, True),
            ("genre_ids", T.ArrayType(_I), False),
            ("popularity", _D, True),
            ("adult", _B, False),
            ("video", _B, False),
            ("overview", _S, True),
            ("updated_at", _TS, False),
        ]
    ),
    "film_cast": _schema(
        [
            ("film_id", _L, False),
            ("person_id", _L, False),
            ("person_name", _S, True),
            ("credit_order", _I, True),
        ]
    ),
    "ensemble_films": _schema([("film_id", _L, False), ("score", _L, True)]),
    "ensemble_cast": _schema([("film_id", _L, False), ("person_id", _L, False), ("credit_order", _I, True)]),
    "similar_pages": _schema(
        [
            ("request_id", _L, False),
            ("film_id", _L, False),
            ("page", _I, False),
            ("status", _I, False),
            ("fetched_at", _TS, False),
            ("results", T.ArrayType(_RESULT), True),
        ]
    ),
    "mail_edges": _schema([("src", _S, False), ("dst", _S, False), ("weight", _I, True)]),
    "links": _schema([("src", _L, False), ("dst", _L, False)]),
    "edge_blocks": _schema(
        [
            ("block_id", _L, False),
            ("file_name", _S, False),
            ("byte_offset", _L, False),
            ("payload", T.BinaryType(), False),
        ]
    ),
    "ngram_counts": _schema(
        [("gram", _S, False), ("year", _I, False), ("occurrences", _F, True), ("books", _F, True)]
    ),
    "majors": _schema(
        [
            ("major_code", _I, False),
            ("major", _S, False),
            ("major_category", _S, False),
            ("grad_total", _L, False),
            ("grad_employed", _L, False),
            ("grad_full_time_year_round", _L, False),
            ("grad_unemployed", _L, False),
            ("nongrad_total", _L, False),
            ("nongrad_employed", _L, False),
            ("nongrad_full_time_year_round", _L, False),
            ("nongrad_unemployed", _L, False),
            ("grad_unemployment_rate", _D, False),
            ("grad_median", _D, True),
            ("nongrad_unemployment_rate", _D, False),
            ("nongrad_median", _D, True),
            ("grad_share", _D, False),
            ("grad_premium", _D, True),
        ]
    ),
    "products": _schema(
        [
            ("product_id", _L, False),
            ("name", _S, False),
            ("description", _S, True),
            ("brand", _S, True),
            ("category", _S, False),
            ("price", _D, True),
        ]
    ),
    "eeg_readings": _schema(
        [("reading_id", _L, False), ("subject_id", _I, False), ("recorded_at", _TS, False)]
        + [(f"f{i}", _D, True) for i in range(1, 15)]
        + [("eye_closed", _I, False)]
    ),
    "model_predictions": _schema(
        [
            ("run_id", _I, False),
            ("fold", _I, False),
            ("row_id", _L, False),
            ("actual", _D, False),
            ("predicted", _D, True),
        ]
    ),
    "scatter_points": _schema([("point_id", _L, False), ("x", _I, False), ("y", _I, False)]),
}


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def not_null(column: str, what: str) -> Column:
    """The column itself, failing the task on a null instead of passing it on."""
    c = F.col(column)
    return F.when(c.isNull(), F.raise_error(F.lit(f"{what}: null in NOT NULL column {column}"))).otherwise(c)


def enforce(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Project the declared columns in declared order, checking NOT NULL ones row by row.

    Each checked column is a projection of its own, so a job that never
    selects a column never reads it: column pruning reaches the scan.
    """
    check_schema(df.schema, declared, what)
    cols = [
        (F.col(f.name) if f.nullable else not_null(f.name, what)).alias(f.name)
        for f in declared.fields
    ]
    return df.select(*cols)


def read_table(
    spark: SparkSession, data_dir: str, name: str, validate: bool = True, only: dict[str, Sequence] | None = None
) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    The schema check reads only file footers.  With ``validate`` the declared
    NOT NULL columns are checked as rows stream through the scan.  ``only``
    names the values of some columns to read; that filter reaches the Parquet
    scan.  Nulls pass it, so the check still meets them.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    if only:
        for column, values in only.items():
            df = df.where(F.col(column).isin(*values) | F.col(column).isNull())
        kept = read_columns(df, declared, name, validate)
        for column, values in only.items():
            kept = kept.where(F.col(column).isin(*values))
        return kept
    return read_columns(df, declared, name, validate)


def read_columns(df: DataFrame, declared: T.StructType, name: str, validate: bool) -> DataFrame:
    """The declared columns of ``df``, with their NOT NULL checks if ``validate``."""
    if not validate:
        check_schema(df.schema, declared, name)
        return df.select(*[f.name for f in declared.fields])
    return enforce(df, declared, name)
