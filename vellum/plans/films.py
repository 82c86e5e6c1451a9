"""Film catalogue and cast reports.

The catalogue is imported repeatedly: a film may appear several times with
different values.  Every report reads the *current catalogue*, one row per
film: the import with the latest ``updated_at``, ties going to the greater
``(score, popularity, title)`` with nulls lowest.  Cast membership is used
exactly as stored: repeated rows count each time and names are compared as
stored (case and blanks matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators.cooccurrence import TASK_PAIRS, co_occurrence, collaborator_scores, high_scoring_members
from vellum.operators.history import with_versions
from vellum.operators.relational import group_count, percent_where, top_k
from vellum.operators.separation import busiest_member, separation
from vellum.operators.trees import grow_trees
from vellum.sources.catalog import BUCKET, define_view, describe, latest_per_key, merge_buckets, replace_table, upsert_latest
from vellum.sources.delimited import read_delimited, write_delimited
from vellum.sources.tables import read_table

CURRENT_ORDER = ["updated_at", "score", "popularity", "title"]

# The current catalogue in SQL: the latest import per film, ties broken by
# (score, popularity, title) and then by every other column, nulls lowest.
CURRENT_FILMS_SQL = """
SELECT film_id, title, score, release_year, genre_ids, popularity, adult, video, overview, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY film_id
    ORDER BY updated_at DESC, score DESC NULLS LAST, popularity DESC NULLS LAST, title DESC NULLS LAST,
             release_year DESC NULLS LAST, genre_ids DESC NULLS LAST, adult DESC, video DESC,
             overview DESC NULLS LAST) AS rn
  FROM films) ranked
WHERE rn = 1
"""


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def film_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_cast")


def current_catalogue(films_df: DataFrame, with_overview: bool = True) -> DataFrame:
    """One row per film_id: the latest import, merged by :data:`CURRENT_ORDER`.

    Rows tied on every ordering column are decided by the other columns in
    declared order.  ``overview`` comes after all of them but ``updated_at``
    (itself an ordering column), so leaving it out with
    ``with_overview=False`` picks the same rows while never reading the
    widest column.
    """
    df = films_df if with_overview else films_df.drop("overview")
    return latest_per_key(df, ["film_id"], CURRENT_ORDER)


def current_films(spark: SparkSession, data_dir: str, with_overview: bool = True) -> DataFrame:
    return current_catalogue(films(spark, data_dir), with_overview)


# --- loads -----------------------------------------------------------------


def film_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the film imports and merge them into table ``film_catalog`` by film_id.

    Re-running with the same imports, or with imports that only add older
    versions of a film, leaves the table unchanged.  Imports from any folder
    are merged; use a database of its own for another catalogue.
    """
    incoming = current_catalogue(films(spark, data_dir))
    return upsert_latest(spark, incoming, "film_catalog", ["film_id"], CURRENT_ORDER)


def film_cast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate cast membership and (re)create table ``film_cast_table`` with every row kept."""
    return replace_table(spark, film_cast(spark, data_dir), "film_cast_table")


# --- versions of films ------------------------------------------------------

FILM_CATALOG_HISTORY_SQL = """
WITH imports AS (
  SELECT film_id, updated_at, title, score, popularity FROM films
  QUALIFY row_number() OVER (PARTITION BY film_id, updated_at
    ORDER BY score DESC NULLS LAST, popularity DESC NULLS LAST, title DESC NULLS LAST) = 1),
compared AS (
  SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
    OR score IS DISTINCT FROM lag(score) OVER w OR popularity IS DISTINCT FROM lag(popularity) OVER w AS starts
  FROM imports WINDOW w AS (PARTITION BY film_id ORDER BY updated_at))
SELECT film_id, CAST(row_number() OVER w AS INTEGER) AS version, title, score, popularity,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM compared WHERE starts WINDOW w AS (PARTITION BY film_id ORDER BY updated_at)
"""

FILM_HISTORY = "film_history"
_VERSIONED = ["title", "score", "popularity"]


def merge_film_history(spark: SparkSession, imports: DataFrame, name: str = FILM_HISTORY) -> DataFrame:
    """Merge film imports into history table ``name`` and return all versions of all films.

    The table keeps every import beside the version it belongs to, since an
    import that arrives late may split the period of a version in two.  Of
    several imports of a film at one time the greatest by score, popularity and
    title counts.  The result is the same in whatever order and number of
    batches imports arrive.
    """
    columns = ["film_id", "updated_at", *_VERSIONED]
    one = ["score", "popularity", "title"]

    def merge(rows: DataFrame) -> DataFrame:
        chosen = latest_per_key(rows.select(BUCKET, *columns), [BUCKET, "film_id", "updated_at"], one)
        return with_versions(chosen, [BUCKET, "film_id"], "updated_at", _VERSIONED)

    incoming = latest_per_key(imports.select(columns), ["film_id", "updated_at"], one)
    stored = merge_buckets(spark, incoming, name, ["film_id"], merge)
    return stored.where("updated_at = valid_from").select("film_id", "version", *_VERSIONED, "valid_from", "valid_to")


def film_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the film imports into table ``film_history``: each version of a film and when it was valid.

    As with ``film_catalog``, imports from any folder are merged.
    """
    return merge_film_history(spark, films(spark, data_dir))


# --- catalogue reports -----------------------------------------------------

TOP_SCORED_FILMS_SQL = f"""
WITH cur AS ({CURRENT_FILMS_SQL})
SELECT film_id, title, score FROM cur WHERE score IS NOT NULL
ORDER BY score DESC, title ASC NULLS LAST, film_id ASC LIMIT 7
"""


def top_scored(current: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` highest-scoring films; title in code-point order, nulls last, then id."""
    scored = current.where(F.col("score").isNotNull()).select("film_id", "title", "score")
    return top_k(scored, [F.col("score").desc(), F.col("title").asc_nulls_last(), F.col("film_id").asc()], k)


def top_scored_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_scored(current_films(spark, data_dir, with_overview=False))


HIGH_SCORE_SHARE_SQL = f"""
WITH cur AS ({CURRENT_FILMS_SQL})
SELECT count(*) AS films, count(*) FILTER (WHERE score > 50) AS above_50,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE score > 50) / count(*) END AS prop
FROM cur
"""


def share_above(current: DataFrame, above: int = 50) -> DataFrame:
    return percent_where(current, F.col("score") > F.lit(above), "films", "above_50", "prop")


def high_score_share(spark: SparkSession, data_dir: str, above: int = 50) -> DataFrame:
    """Percentage of current films scoring strictly above ``above``; the denominator counts every film."""
    return share_above(current_films(spark, data_dir, with_overview=False), above)


PROLIFIC_CAST_TOP5_SQL = """
SELECT person_id, person_name, count(*) AS film_count FROM film_cast
GROUP BY person_id, person_name
ORDER BY film_count DESC, person_name ASC NULLS LAST, person_id ASC LIMIT 5
"""


def prolific_cast(cast: DataFrame, k: int = 5) -> DataFrame:
    counted = group_count(cast, ["person_id", "person_name"], name="film_count")
    order = [F.col("film_count").desc(), F.col("person_name").asc_nulls_last(), F.col("person_id").asc()]
    return top_k(counted, order, k)


def prolific_cast_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five (person_id, person_name) groups with the most cast rows."""
    return prolific_cast(film_cast(spark, data_dir))


# --- cast joined to scores -------------------------------------------------

HIGH_SCORING_CAST_SQL = f"""
WITH cur AS ({CURRENT_FILMS_SQL})
SELECT c.person_id, c.person_name, avg(f.score) AS average_score, count(*) AS film_count
FROM film_cast c JOIN cur f ON c.film_id = f.film_id
WHERE f.score > 50
GROUP BY c.person_id, c.person_name
HAVING count(*) > 2
ORDER BY average_score DESC, person_name ASC NULLS LAST, person_id ASC LIMIT 10
"""


def high_scorers(cast: DataFrame, current: DataFrame) -> DataFrame:
    result = high_scoring_members(
        cast,
        current,
        item="film_id",
        member_keys=["person_id", "person_name"],
        above=50,
        min_items=3,
        k=10,
        order_name="person_name",
    )
    return result.select("person_id", "person_name", "average_score", "film_count")


def high_scoring_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast members with more than two credits in films scoring above 50; top ten by mean score."""
    return high_scorers(film_cast(spark, data_dir), current_films(spark, data_dir, with_overview=False))


CAST_CO_OCCURRENCE_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_FILMS_SQL})
SELECT a.person_id AS person_id1, b.person_id AS person_id2, count(*) AS film_count,
       avg(f.score) AS average_score
FROM film_cast a JOIN film_cast b ON a.film_id = b.film_id AND a.person_id < b.person_id
JOIN cur f ON f.film_id = a.film_id
GROUP BY a.person_id, b.person_id
HAVING count(*) >= 3 AND avg(f.score) >= 40
"""


def cast_pairs(cast: DataFrame, current: DataFrame, min_count: int = 3, min_avg: float = 40) -> DataFrame:
    pairs = co_occurrence(cast, current, "film_id", "person_id", "score", min_count, min_avg)
    return pairs.select(
        F.col("m1").alias("person_id1"),
        F.col("m2").alias("person_id2"),
        F.col("item_count").alias("film_count"),
        "average_score",
    )


def cast_co_occurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast pairs sharing at least three credits whose films average at least 40."""
    return cast_pairs(film_cast(spark, data_dir), current_films(spark, data_dir, with_overview=False))


CO_OCCURRENCE_SUMMARY_SQL = f"""
WITH pairs AS ({CAST_CO_OCCURRENCE_PAIRS_SQL})
SELECT count(*) AS pair_count, avg(average_score) AS mean_average_score FROM pairs
"""


def pair_summary(pairs: DataFrame) -> DataFrame:
    return pairs.agg(
        F.count(F.lit(1)).alias("pair_count"), F.avg("average_score").alias("mean_average_score")
    )


def co_occurrence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of qualifying cast pairs and the plain mean of their average scores."""
    return pair_summary(cast_co_occurrence_pairs(spark, data_dir))


BEST_COLLABORATORS_SQL = f"""
WITH pairs AS ({CAST_CO_OCCURRENCE_PAIRS_SQL}),
ends AS (
  SELECT person_id1 AS person_id, average_score FROM pairs
  UNION
  SELECT person_id2 AS person_id, average_score FROM pairs),
names AS (SELECT person_id, min(person_name) AS person_name FROM film_cast GROUP BY person_id)
SELECT e.person_id, n.person_name, avg(e.average_score) AS collaboration_score
FROM ends e LEFT JOIN names n ON e.person_id = n.person_id
GROUP BY e.person_id, n.person_name
ORDER BY collaboration_score DESC, person_name ASC NULLS LAST, person_id ASC LIMIT 5
"""


def top_collaborators(cast: DataFrame, pairs: DataFrame, k: int = 5) -> DataFrame:
    scored = collaborator_scores(pairs, "person_id1", "person_id2", "average_score")
    names = cast.groupBy("person_id").agg(F.min("person_name").alias("person_name"))
    named = scored.join(names, scored["member"] == names["person_id"], "left").select(
        scored["member"].alias("person_id"), "person_name", "collaboration_score"
    )
    order = [F.col("collaboration_score").desc(), F.col("person_name").asc_nulls_last(), F.col("person_id").asc()]
    return top_k(named, order, k)


def best_collaborators(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cast members whose qualifying collaborations have the highest mean pair score."""
    return top_collaborators(film_cast(spark, data_dir), cast_co_occurrence_pairs(spark, data_dir), k)


CAST_PAIRS_LARGE_CAST_SQL = """
SELECT a.person_id AS person_id1, b.person_id AS person_id2, count(*) AS film_count, avg(f.score) AS average_score
FROM ensemble_cast a JOIN ensemble_cast b ON a.film_id = b.film_id AND a.person_id < b.person_id
JOIN ensemble_films f ON f.film_id = a.film_id
GROUP BY a.person_id, b.person_id
HAVING count(*) >= 3 AND avg(f.score) >= 40
"""


def cast_pairs_large_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people who share at least three films that average at least 40, where one film has a very large cast.

    The pairs of that film are never listed: people who meet in other films are
    looked up in its cast.
    """
    return cast_pairs(read_table(spark, data_dir, "ensemble_cast"), read_table(spark, data_dir, "ensemble_films"))


# --- the workspace for ad-hoc queries ----------------------------------------------

GOOD_COLLABORATION = "good_collaboration"

# Repeated cast rows are counted first, so they multiply a number instead of rows.
# Each person is sent to a task with those who come after them in a film, and pairs are
# written out where they are counted, by as many tasks as their number needs.
_GOOD_COLLABORATION_VIEW = """
WITH member AS (SELECT film_id, person_id, count(*) AS n FROM film_cast_table WHERE person_id IS NOT NULL GROUP BY film_id, person_id),
listed AS (
  SELECT m.film_id, f.score, array_sort(collect_list(struct(m.person_id, m.n))) AS people
  FROM member m JOIN film_catalog f ON m.film_id = f.film_id GROUP BY m.film_id, f.score),
dealt AS (
  SELECT /*+ REPARTITION({tasks}, person_id1) */ score, one.person_id AS person_id1, one.n AS n1, slice(people, i + 2, size(people)) AS later
  FROM listed LATERAL VIEW posexplode(people) AS i, one),
met AS (SELECT score, person_id1, other.person_id AS person_id2, n1 * other.n AS n FROM dealt LATERAL VIEW explode(later) AS other),
pairs AS (
  SELECT person_id1, person_id2, sum(n) AS film_count,
         try_divide(sum(n * score), sum(CASE WHEN score IS NOT NULL THEN n END)) AS average_score
  FROM met GROUP BY person_id1, person_id2)
SELECT person_id1, person_id2, film_count, average_score FROM pairs WHERE film_count >= 3 AND average_score >= 40
"""


def define_good_collaboration(spark: SparkSession) -> None:
    """Define the view of good collaborations, with tasks for as many pairs as the loaded cast has."""
    sizes = spark.table("film_cast_table").groupBy("film_id").agg(F.count_distinct("person_id").alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).cast("long")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-pairs // TASK_PAIRS))
    define_view(spark, GOOD_COLLABORATION, _GOOD_COLLABORATION_VIEW.format(tasks=tasks))


def film_workspace_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``film_catalog`` and ``film_cast_table``, define the view of good collaborations and list all columns.

    The view holds the pairs of :func:`cast_co_occurrence_pairs` as a query over
    the two tables, so it shows new pairs as soon as a table is loaded anew.  One
    row per column of the three relations, with the number of rows each one has.
    """
    film_catalog_load(spark, data_dir)
    film_cast_load(spark, data_dir)
    define_good_collaboration(spark)
    listed = None
    for name in ("film_catalog", "film_cast_table", GOOD_COLLABORATION):
        kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        columns = describe(spark, name).select(
            F.lit(name).alias("relation"),
            F.lit(kind).alias("kind"),
            "position",
            "column_name",
            F.lower("data_type").alias("data_type"),
            spark.table(name).select(F.count(F.lit(1))).scalar().alias("row_count"),
        )
        listed = columns if listed is None else listed.unionByName(columns)
    return listed


def cast_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest chain of shared films from the person with the most films to every cast member."""
    cast = film_cast(spark, data_dir).select("person_id", "film_id")
    start = busiest_member(cast, "person_id", "film_id")
    return separation(cast, start, "person_id", "film_id").withColumnRenamed("via", "via_person_id")


# --- what tells well-scored films ---------------------------------------------------


def film_score_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """An entropy tree that tells current films scoring above 50 from the rest, one row per node.

    It splits on the release year by order and on main genre, adult and video by
    equality.  ``positives`` counts the films above 50 that reach a node.
    """
    current = current_films(spark, data_dir, with_overview=False).where(F.col("score").isNotNull() & F.col("release_year").isNotNull())
    genre = F.coalesce(F.get("genre_ids", F.lit(0)), F.lit(0))
    rows = current.select(
        F.lit(1).alias("tree_id"), "film_id", F.lit(1).cast("long").alias("weight"), (F.col("score") > 50).cast("int").alias("good"),
        "release_year", genre.alias("main_genre"), "adult", "video",
    )
    features = ["release_year", "main_genre", "adult", "video"]
    nodes, _ = grow_trees(rows, features, "good", "film_id", categorical=features[1:])
    return nodes.select("node_id", "feature", "split_value", F.col("rows").alias("films"), "positives", "prediction")


# --- delimited exchange of scored films -----------------------------------------

SCORED_FILM_SCHEMA = T.StructType(
    [
        T.StructField("film_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)


def scored_films(current: DataFrame) -> DataFrame:
    return current.select("film_id", "title", "score")


def write_scored_films(df: DataFrame, path: str) -> str:
    """Headerless CSV; fields with commas, quotes or line breaks quoted, inner quotes doubled."""
    return write_delimited(scored_films(df), path, sep=",", header=False)


def read_scored_films(spark: SparkSession, path: str) -> DataFrame:
    """Read scored-film CSV with the declared schema, failing on a malformed line."""
    return read_delimited(spark, path, SCORED_FILM_SCHEMA, sep=",", header=False)
