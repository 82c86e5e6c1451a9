"""Chains of shared items between members, such as people linked by films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators.iteration import adaptive_cut
from vellum.session import fresh_dir


def busiest_member(membership: DataFrame, member: str, item: str) -> DataFrame:
    """One row: the member with the most distinct items, the smallest on ties."""
    counts = membership.select(member, item).distinct().groupBy(member).agg(F.count(item).alias("_items"))
    return counts.orderBy(F.desc("_items"), member).limit(1).select(member)


def separation(membership: DataFrame, start: DataFrame, member: str, item: str) -> DataFrame:
    """The shortest chain from ``start`` to every member: ``member, steps, via``.

    Two members are linked if they share an item.  ``via`` is the smallest
    member linked to this one that is a step nearer to the start.  Both are null
    for members that no chain reaches, and ``via`` for the start itself.  Rows
    without a member or an item link nobody.

    The search goes from members to their items and on to the members of these,
    so the pairs within an item are never listed, however many members it has.
    An item next to the newest members was reached with them or one step before,
    and the same holds for members, so each layer is compared with the one before
    it only.  Layers are written as they are found and read together at the end.
    """
    spark = membership.sparkSession
    links = adaptive_cut(membership.where(F.col(member).isNotNull()).select(F.col(member).alias("member"), F.col(item).alias("item")).distinct())
    path = fresh_dir(spark, "separation")

    def written(layer: DataFrame, name: str) -> DataFrame:
        layer.write.parquet(f"{path}/{name}")
        return spark.read.schema(layer.schema).parquet(f"{path}/{name}")

    kind = links.schema["member"].dataType
    people = written(start.select(F.col(member).alias("member"), F.lit(None).cast(kind).alias("via")), "members/steps=0")
    items = links.select("item").limit(0)
    schema = T.StructType([*people.schema, T.StructField("steps", T.IntegerType())])
    steps = 0
    while not people.isEmpty():
        near = links.join(people.select("member"), "member").where(F.col("item").isNotNull())
        met = near.groupBy("item").agg(F.min("member").alias("via"))
        items = written(met.join(items.select("item"), "item", "left_anti"), f"items/{steps}")
        steps += 1
        reached = links.join(items, "item").groupBy("member").agg(F.min("via").alias("via"))
        people = written(reached.join(people.select("member"), "member", "left_anti"), f"members/steps={steps}")
    found = spark.read.schema(schema).parquet(f"{path}/members")
    return links.select("member").distinct().join(found, "member", "left").select(F.col("member").alias(member), "steps", "via")
