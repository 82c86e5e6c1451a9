"""Delimited text sources and sinks.

Three reading styles cover the inputs a team receives as text:

* a declared schema with optional quoting (:func:`read_delimited`),
* a header line with inferred types (:func:`read_inferred`),
* tab-separated files where quotes are ordinary characters
  (``quote=None``), read from a directory or glob as one table.

Readers default to ``FAILFAST``: a malformed line fails the job instead of
being dropped or silently turned into nulls.  Writers quote fields that hold
the separator, quotes or line breaks, double inner quotes and keep leading and
trailing blanks, so that :func:`read_delimited` gives back exactly what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark's CSV codec turns quoting off when the quote character is NUL.
_NO_QUOTE = "\u0000"
# Stands for an empty field while reading.  It is not the empty string, which a quoted empty field gives.
_NO_VALUE = "\u0001"


def _common(sep: str, quote: str | None) -> dict[str, str]:
    opts = {
        "sep": sep,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
    }
    if quote is None:
        opts["quote"] = _NO_QUOTE
        opts["escape"] = _NO_QUOTE
    else:
        opts["quote"] = quote
        opts["escape"] = quote
    return opts


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    sep: str = ",",
    header: bool = False,
    quote: str | None = '"',
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read delimited text into a declared schema.

    ``path`` may be a file, a directory or a glob.  With ``quote=None`` the
    fields are split on ``sep`` alone, so quotes and commas are data.
    Quoted fields may span lines.  An empty field is null, a quoted empty one
    an empty string.
    """
    opts = _common(sep, quote)
    opts.update({"header": str(header).lower(), "mode": mode, "enforceSchema": "true", "nullValue": _NO_VALUE})
    if quote is not None:
        opts["multiLine"] = "true"
    return spark.read.options(**opts).schema(schema).csv(path)


def read_inferred(spark: SparkSession, path: str, sep: str = ",", quote: str = '"') -> DataFrame:
    """Read delimited text with a header line, inferring column types from the values."""
    opts = _common(sep, quote)
    opts.update(
        {
            "header": "true",
            "inferSchema": "true",
            "mode": "FAILFAST",
            "multiLine": "true",
            "prefersDecimal": "false",
            "inferDate": "false",
            "inferTimestamp": "false",
        }
    )
    return spark.read.options(**opts).csv(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = False,
    quote: str | None = '"',
    files: int | None = None,
) -> str:
    """Write ``df`` as delimited text, replacing whatever ``path`` held.

    Nulls become empty unquoted fields and empty strings ``""``.  With
    ``quote=None`` nothing is quoted, which suits tab-separated output whose
    fields never hold tabs or line breaks.  ``files`` sets the number of
    part files; by default the data's own partitioning decides.
    """
    opts = _common(sep, quote)
    opts["header"] = str(header).lower()
    if quote is not None:
        opts["quoteAll"] = "false"
        opts["emptyValue"] = quote + quote
    else:
        opts["emptyValue"] = ""
    out = df if files is None else df.repartition(files)
    out.write.mode("overwrite").options(**opts).csv(path)
    return path


def spark_type_name(data_type: T.DataType) -> str:
    """Spark SQL's short name of a type: ``int``, ``bigint``, ``double``, ``string``..."""
    return data_type.simpleString()
