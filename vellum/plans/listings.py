"""Product listing cleanup and scatter-chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.columns import fill_blank, flag_above, flag_contains, magnitude, rescale
from vellum.operators.relational import above_mean, argmin, merge_spellings
from vellum.sources.catalog import replace_table
from vellum.sources.tables import read_table

OFFER_WORDS = ("discount", "offer", "sale")

LISTING_CLEANUP_SQL = """
SELECT product_id, name, category, price,
       CASE WHEN brand IS NULL OR regexp_matches(brand, '^\\s*$') THEN 'Unbranded' ELSE brand END AS brand_clean,
       CASE WHEN price > 100 THEN 1 ELSE 0 END AS price_over_100,
       CASE WHEN contains(description, 'discount') OR contains(description, 'offer')
                 OR contains(description, 'sale') THEN 1 ELSE 0 END AS has_offer_word
FROM products
"""


def clean_listings(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        "name",
        "category",
        "price",
        fill_blank("brand", "Unbranded").alias("brand_clean"),
        flag_above("price", 100).alias("price_over_100"),
        flag_contains("description", OFFER_WORDS).alias("has_offer_word"),
    )


def listing_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default blank brands, flag prices above 100 and offer words; written as table ``products_clean``."""
    return replace_table(spark, clean_listings(read_table(spark, data_dir, "products")), "products_clean")


LISTING_BRAND_MERGE_SQL = """
WITH b AS (SELECT brand AS spelling, regexp_replace(brand, '^\\s+|\\s+$', '', 'g') AS trimmed FROM products WHERE NOT regexp_matches(brand, '^\\s*$')),
c AS (SELECT lower(trimmed) AS normal, trimmed, count(*) AS n FROM b GROUP BY ALL),
m AS (SELECT normal, trimmed AS merged_brand FROM c QUALIFY row_number() OVER (PARTITION BY normal ORDER BY n DESC, trimmed) = 1)
SELECT spelling, merged_brand, count(*) AS product_count FROM b JOIN m ON m.normal = lower(b.trimmed) GROUP BY ALL
"""


def listing_brand_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge brand spellings that differ only in case or outer white space, and list what became what.

    The listings are written with their merged brand as table ``products_merged``;
    those without a brand have none there.
    """
    products = read_table(spark, data_dir, "products")
    merged = merge_spellings(products, "brand", "merged_brand")
    replace_table(spark, products.join(merged.select(F.col("spelling").alias("brand"), "merged_brand"), "brand", "left").select(*products.columns, "merged_brand"), "products_merged")
    return merged.select("spelling", "merged_brand", F.col("rows").alias("product_count"))


# Chart geometry: both axes span [10, 250]; x maps to [30, 440], y to [270, 30]
# (reversed), and the radius uses both mapped to [1, 5].
DOMAIN = (10, 250)
X_RANGE = (30, 440)
Y_RANGE = (270, 30)
SIZE_RANGE = (1, 5)

SCATTER_CHART_SQL = """
WITH s AS (
  SELECT point_id, 30 + (x - 10) * (410.0 / 240) AS sx, 270 + (y - 10) * (-240.0 / 240) AS sy,
         sqrt(pow(1 + (x - 10) * (4.0 / 240), 2) + pow(1 + (y - 10) * (4.0 / 240), 2)) AS radius
  FROM scatter_points)
SELECT point_id, sx, sy, radius,
       CASE WHEN sx > (SELECT avg(trunc(sx)) FROM s) THEN 'blue' ELSE 'green' END AS stroke
FROM s
"""


def scatter_chart(points: DataFrame) -> DataFrame:
    scaled = points.select(
        "point_id",
        rescale("x", DOMAIN, X_RANGE).alias("sx"),
        rescale("y", DOMAIN, Y_RANGE).alias("sy"),
        magnitude(rescale("x", DOMAIN, SIZE_RANGE), rescale("y", DOMAIN, SIZE_RANGE)).alias("radius"),
    )
    flag = above_mean(scaled, "sx", truncate=True)
    return scaled.select("point_id", "sx", "sy", "radius", F.when(flag, "blue").otherwise("green").alias("stroke"))


def scatter_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled positions, radius and a colour flag against the global mean of truncated scaled x."""
    return scatter_chart(read_table(spark, data_dir, "scatter_points"))


LOWEST_POINT_SQL = """
SELECT point_id, x, y, 30 + (x - 10) * (410.0 / 240) AS sx, 270 + (y - 10) * (-240.0 / 240) AS sy
FROM scatter_points ORDER BY y, point_id LIMIT 1
"""


def lowest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point with the smallest y (smallest id on ties) with its scaled position."""
    best = argmin(read_table(spark, data_dir, "scatter_points"), "y", ["point_id"], keep=["x"])
    return best.select(
        "point_id", "x", "y", rescale("x", DOMAIN, X_RANGE).alias("sx"), rescale("y", DOMAIN, Y_RANGE).alias("sy")
    )
