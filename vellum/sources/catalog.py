"""Named tables backed by Parquet snapshots.

A table is an external Parquet table in the session catalog.  Every write
goes to a new snapshot folder and the table is then re-pointed at it, so a
reader never sees a half-written table, a failed job leaves the previous
snapshot in place, and a job may read the table it is about to replace.
Earlier snapshots are left where they are; they are the table's history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.session import fresh_dir


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make table ``name`` hold exactly the rows of ``df``.

    A table with the same columns is re-pointed at the new snapshot in one
    step and keeps its properties; otherwise it is created anew.
    """
    location = fresh_dir(spark, f"tables/{name}")
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    if not partition_by and spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        stored = [(f.name, f.dataType) for f in spark.table(name).schema]
        if stored == [(f.name, f.dataType) for f in df.schema]:
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=location, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")
    return spark.table(name)


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store ``query`` as view ``name``, in place of an earlier one.

    The query is run anew whenever the view is read, so it follows tables that
    are loaded again.  It may name tables and views of the catalog only.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def drop_view(spark: SparkSession, name: str) -> None:
    """Remove view ``name`` if there is one; the tables it reads stay."""
    spark.sql(f"DROP VIEW IF EXISTS {_quote(name)}")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The table's properties, or an empty dict when the table does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}


def set_table_properties(spark: SparkSession, name: str, props: dict[str, str]) -> None:
    pairs = ", ".join(f"'{k}' = '{v.replace(chr(39), chr(39) * 2)}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({pairs})")


def describe(spark: SparkSession, name: str) -> DataFrame:
    """The columns of a table or view: name, type and nullability, in order."""
    rows = [
        (i + 1, c.name, c.dataType, c.nullable)
        for i, c in enumerate(spark.catalog.listColumns(name))
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, nulls lowest.

    Rows equal in every ordering column are decided by the remaining columns,
    so the choice never depends on input order.  The pick is an aggregate,
    which Spark combines map-side before the shuffle on ``key``.
    """
    key = list(key)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in key]
    ranked = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.struct(*rest).alias("_row"),
    )
    picked = df.groupBy(*key).agg(F.max(ranked).alias("_best"))
    return picked.select(*key, *[F.col("_best._row")[c].alias(c) for c in rest]).select(*df.columns)


def upsert_latest(
    spark: SparkSession,
    incoming: DataFrame,
    name: str,
    key: Sequence[str],
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``incoming`` into table ``name`` keeping the latest row per key.

    The merge is idempotent: merging the same rows again, or rows that lose
    to the stored ones, leaves the table's contents unchanged.
    """
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        current = spark.table(name).select(*incoming.columns)
        merged = latest_per_key(current.unionByName(incoming), key, order)
    else:
        merged = latest_per_key(incoming, key, order)
    return replace_table(spark, merged, name, partition_by)


BUCKET = "bucket"
_BUCKETS = "buckets"


def merge_buckets(
    spark: SparkSession,
    incoming: DataFrame,
    name: str,
    key: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    buckets: int = 32,
) -> DataFrame:
    """Merge ``incoming`` into table ``name``, writing only the buckets that its keys fall into.

    Rows are dealt to buckets by a hash of ``key``.  ``merge`` gets the stored
    and the new rows of the touched buckets, with the column ``bucket``, and
    returns the rows to store; it must keep that column and treat each key by
    itself.  Columns that it adds are null in the new rows it gets.  Each bucket
    is read and written by one task, so ``buckets``, which a table keeps from its
    first merge on, should suit the size it will grow to.

    Touched buckets are written to a new folder and the table's partitions are
    then pointed there one by one.  A key is in one bucket, so readers never see
    half of its rows, and a merge that failed midway can be run again.
    """
    known = table_properties(spark, name)
    buckets = int(known.get(_BUCKETS, buckets))
    dealt = incoming.withColumn(BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    touched = [r[0] for r in dealt.select(BUCKET).distinct().collect()]
    if known:
        spark.catalog.refreshTable(name)
        stored = spark.table(name).where(F.col(BUCKET).isin(touched))
        dealt = stored.unionByName(dealt, allowMissingColumns=True)
    merged = merge(dealt.repartition(BUCKET))
    location = fresh_dir(spark, f"tables/{name}")
    merged.write.partitionBy(BUCKET).parquet(location)
    if not known:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in merged.schema)
        spark.sql(
            f"CREATE TABLE {_quote(name)} ({columns}) USING parquet PARTITIONED BY ({BUCKET}) "
            f"LOCATION '{location}' TBLPROPERTIES ('{_BUCKETS}' = '{buckets}')"
        )
    places = {b: f"PARTITION ({BUCKET} = {b})" for b in touched}
    listed = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
    added = [f"{part} LOCATION '{location}/{BUCKET}={b}'" for b, part in places.items() if f"{BUCKET}={b}" not in listed]
    if added:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD {' '.join(added)}")
    for b, part in places.items():
        if f"{BUCKET}={b}" in listed:
            spark.sql(f"ALTER TABLE {_quote(name)} {part} SET LOCATION '{location}/{BUCKET}={b}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
