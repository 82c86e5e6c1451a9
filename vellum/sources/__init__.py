"""Scans and sinks: declared-schema Parquet, delimited text, binary records and tables."""

from vellum.sources.binary import FixedWidthSource, decode_blocks, read_fixed_width, record_dtype
from vellum.sources.catalog import describe, latest_per_key, replace_table, upsert_latest
from vellum.sources.delimited import read_delimited, read_inferred, spark_type_name, write_delimited
from vellum.sources.tables import SCHEMAS, SchemaMismatch, read_table, table_path

__all__ = [
    "FixedWidthSource",
    "SCHEMAS",
    "SchemaMismatch",
    "decode_blocks",
    "describe",
    "latest_per_key",
    "read_delimited",
    "read_fixed_width",
    "read_inferred",
    "read_table",
    "record_dtype",
    "replace_table",
    "spark_type_name",
    "table_path",
    "upsert_latest",
    "write_delimited",
]
