"""Graduate employment by major: a long-form chart table and a typed CSV scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vellum.operators.relational import keep_members, measure_table
from vellum.sources.delimited import read_inferred, spark_type_name
from vellum.sources.tables import read_table

CHART_CATEGORIES = ("Computers & Mathematics", "Humanities & Liberal Arts")
CHART_MEASURES = ("grad_total", "grad_employed", "grad_unemployed")

MAJOR_EMPLOYMENT_CHART_SQL = """
WITH kept AS (SELECT * FROM majors WHERE major_category IN ('Computers & Mathematics', 'Humanities & Liberal Arts')),
g AS (SELECT major, sum(grad_total) AS t, sum(grad_employed) AS e, sum(grad_unemployed) AS u FROM kept GROUP BY major)
SELECT major, measure, measure_order, value FROM (
  SELECT major, 'grad_total' AS measure, 1 AS measure_order, CAST(t AS BIGINT) AS value FROM g UNION ALL
  SELECT major, 'grad_employed', 2, CAST(e AS BIGINT) FROM g UNION ALL
  SELECT major, 'grad_unemployed', 3, CAST(u AS BIGINT) FROM g) x
ORDER BY major, measure_order
"""


def major_employment_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduate totals, employed and unemployed per major in two categories, in long form."""
    majors = read_table(spark, data_dir, "majors", only={"major_category": CHART_CATEGORIES})
    kept = keep_members(majors, "major_category", CHART_CATEGORIES)
    long = measure_table(kept, ["major"], CHART_MEASURES)
    return long.orderBy("major", "measure_order")


def inferred_column_types(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with type inference; one row per column: position, name, Spark type.

    The scan is distributed; only the inferred schema, one entry per column,
    comes back to the driver.
    """
    schema = read_inferred(spark, path).schema
    rows = [(i + 1, f.name, spark_type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    out = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("spark_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, out)
