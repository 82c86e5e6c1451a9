"""Fixed-width binary records, from stored blocks or from raw files.

Large edge and degree files arrive as raw bytes: consecutive records of a
few 32- or 64-bit numbers in a stated byte order.  They are stored as blocks
``(file_name, byte_offset, payload)``; each block is decoded independently
inside the task that reads it, with NumPy viewing the bytes in place, so the
decode scales with the number of blocks and never moves a file through one
process.  A trailing part shorter than one record (a torn write) is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_SPARK_TYPES = {
    "i4": T.IntegerType(),
    "i8": T.LongType(),
    "f4": T.FloatType(),
    "f8": T.DoubleType(),
}

#: Most records of a block that are decoded at a time.
RECORDS = 100_000


def record_dtype(fields: Sequence[tuple[str, str]], byte_order: str) -> np.dtype:
    """NumPy record type of ``fields`` such as ``[("src", "i4"), ("dst", "i4")]``.

    ``byte_order`` is ``"big"`` or ``"little"``.
    """
    prefix = {"big": ">", "little": "<"}[byte_order]
    return np.dtype([(name, prefix + code) for name, code in fields])


def decode_blocks(
    blocks: DataFrame,
    fields: Sequence[tuple[str, str]] = (("src", "i4"), ("dst", "i4")),
    byte_order: str = "big",
    file_col: str = "file_name",
    offset_col: str = "byte_offset",
    payload_col: str = "payload",
) -> DataFrame:
    """One row per complete record: ``file_name, record_no, <fields>``.

    ``record_no`` is the 0-based index of the record within its file,
    ``(byte_offset + width * k) / width`` for the k-th record of a block.
    """
    dtype = record_dtype(fields, byte_order)
    width = dtype.itemsize
    names = [name for name, _ in fields]
    out_schema = T.StructType(
        [T.StructField("file_name", T.StringType(), False), T.StructField("record_no", T.LongType(), False)]
        + [T.StructField(name, _SPARK_TYPES[code], False) for name, code in fields]
    )
    arrow_schema = to_arrow_schema(out_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, offset, payload in zip(*batch.columns, strict=True):
                raw = payload.as_buffer()
                records = np.frombuffer(raw, dtype=dtype, count=len(raw) // width)
                for start in range(0, len(records), RECORDS):
                    part = records[start : start + RECORDS]
                    first = offset.as_py() // width + start
                    columns = [pa.repeat(file_name, len(part)), pa.array(np.arange(first, first + len(part)))]
                    columns += [pa.array(part[name].astype(code)) for name, code in fields]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return blocks.select(file_col, offset_col, payload_col).mapInArrow(decode, out_schema).select(
        "file_name", "record_no", *names
    )


# --- raw files -------------------------------------------------------------------

def parse_fields(spec: str) -> list[tuple[str, str]]:
    """``"src:i4,dst:i4"`` -> ``[("src", "i4"), ("dst", "i4")]``."""
    out = []
    for part in spec.split(","):
        name, code = part.strip().split(":")
        if code not in _SPARK_TYPES:
            raise ValueError(f"unsupported field type {code}; use one of {sorted(_SPARK_TYPES)}")
        out.append((name.strip(), code.strip()))
    return out


class ByteRange(InputPartition):
    """A record-aligned slice ``[start, end)`` of one file."""

    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


class FixedWidthReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"]
        self.fields = parse_fields(options["fields"])
        self.byte_order = options.get("byteOrder", "big")
        self.split_bytes = int(options.get("splitBytes", str(128 * 1024 * 1024)))

    def partitions(self) -> list[ByteRange]:
        import glob
        import os

        dtype = record_dtype(self.fields, self.byte_order)
        width = dtype.itemsize
        step = max(width, self.split_bytes - self.split_bytes % width)
        files = sorted(glob.glob(self.path)) or [self.path]
        ranges = []
        for path in files:
            size = os.path.getsize(path)
            usable = size - size % width
            for start in range(0, usable, step):
                ranges.append(ByteRange(path, start, min(start + step, usable)))
        return ranges

    def read(self, partition: ByteRange):
        dtype = record_dtype(self.fields, self.byte_order)
        width = dtype.itemsize
        chunk = max(width, (8 * 1024 * 1024) // width * width)
        with open(partition.path, "rb") as handle:
            handle.seek(partition.start)
            offset = partition.start
            while offset < partition.end:
                raw = handle.read(min(chunk, partition.end - offset))
                count = len(raw) // width
                if count == 0:
                    break
                records = np.frombuffer(raw, dtype=dtype, count=count)
                columns = [
                    pa.array(np.full(count, partition.path, dtype=object), pa.string()),
                    pa.array(offset // width + np.arange(count, dtype=np.int64)),
                ] + [pa.array(records[name].astype(code)) for name, code in self.fields]
                names = ["file_name", "record_no"] + [name for name, _ in self.fields]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                offset += count * width


class FixedWidthSource(DataSource):
    """``spark.read.format("fixed_width")``: raw files of fixed-width binary records.

    Options: ``fields`` (``"src:i4,dst:i4"``, types i4, i8, f4, f8),
    ``byteOrder`` (``big`` or ``little``) and ``splitBytes`` (target bytes per
    task, rounded down to whole records).  Each task reads one record-aligned
    byte range of one file, so large files are read in parallel and a
    trailing partial record is ignored.  Paths (a file or a glob) must be
    reachable from every executor, such as a shared mount.
    """

    @classmethod
    def name(cls) -> str:
        return "fixed_width"

    def schema(self) -> T.StructType:
        fields = parse_fields(self.options["fields"])
        return T.StructType(
            [T.StructField("file_name", T.StringType(), False), T.StructField("record_no", T.LongType(), False)]
            + [T.StructField(name, _SPARK_TYPES[code], False) for name, code in fields]
        )

    def reader(self, schema: T.StructType) -> FixedWidthReader:
        return FixedWidthReader(self.options, schema)


def read_fixed_width(
    spark,
    path: str,
    fields: Sequence[tuple[str, str]] = (("src", "i4"), ("dst", "i4")),
    byte_order: str = "big",
    split_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Read raw fixed-width binary files as ``file_name, record_no, <fields>``."""
    spark.dataSource.register(FixedWidthSource)
    spec = ",".join(f"{name}:{code}" for name, code in fields)
    return (
        spark.read.format("fixed_width")
        .option("fields", spec)
        .option("byteOrder", byte_order)
        .option("splitBytes", str(split_bytes))
        .load(path)
    )
