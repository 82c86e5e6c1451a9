"""Search over film overviews of the current catalogue.

Tokenising follows :mod:`vellum.functions.text`: A-Z folded to a-z, tokens
are runs of a-z, 0-9 or non-ASCII characters.  Null overviews give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.relational import top_k
from vellum.operators.search import match_near, match_term, postings, ranked
from vellum.plans.films import CURRENT_FILMS_SQL, current_films

# The same tokenising in SQL (RE2 syntax): ASCII upper case folded, then runs of
# a-z, 0-9 and non-ASCII characters.
_TOKENS_SQL = f"""
WITH cur AS ({CURRENT_FILMS_SQL}),
tok AS (
  SELECT film_id,
         regexp_extract_all(translate(overview, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[a-z0-9\\x{{80}}-\\x{{10FFFF}}]+') AS toks
  FROM cur WHERE overview IS NOT NULL),
pos AS (SELECT film_id, unnest(toks) AS term, unnest(range(len(toks))) AS p FROM tok)
"""

OVERVIEW_POSTINGS_SQL = (
    _TOKENS_SQL
    + """
SELECT term, film_id, list(CAST(p AS INTEGER) ORDER BY p) AS positions FROM pos GROUP BY term, film_id
"""
)

OVERVIEW_TERM_COUNT_SQL = (
    _TOKENS_SQL
    + """
SELECT 'fight' AS term, count(DISTINCT film_id) AS film_count FROM pos WHERE term = 'fight'
"""
)

OVERVIEW_NEAR_MATCH_SQL = (
    _TOKENS_SQL
    + """
SELECT DISTINCT a.film_id FROM pos a JOIN pos b ON a.film_id = b.film_id
WHERE a.term = 'love' AND b.term = 'story' AND abs(a.p - b.p) BETWEEN 1 AND 6
"""
)


def overview_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional index of overview words: (term, film_id, sorted positions)."""
    return postings(current_films(spark, data_dir).select("film_id", "overview"), "film_id", "overview")


def overview_term_count(spark: SparkSession, data_dir: str, term: str = "fight") -> DataFrame:
    """Number of films whose overview holds ``term`` as a whole token."""
    return match_term(current_films(spark, data_dir).select("film_id", "overview"), "film_id", "overview", term)


def overview_near_match(spark: SparkSession, data_dir: str, a: str = "love", b: str = "story", gap: int = 5) -> DataFrame:
    """Films whose overview has ``a`` and ``b`` within ``gap`` tokens of each other."""
    return match_near(current_films(spark, data_dir).select("film_id", "overview"), "film_id", "overview", a, b, gap)


SEARCH_WORDS = ("fight", "love", "story")

OVERVIEW_RANKED_SEARCH_SQL = (
    _TOKENS_SQL
    + """,
docs AS (SELECT film_id, len(toks) AS len FROM tok),
stat AS (SELECT count(*) AS n_docs, avg(len) AS avg_len FROM docs),
hits AS (SELECT film_id, term, count(*) AS f FROM pos WHERE term IN ('fight', 'love', 'story') GROUP BY film_id, term),
held AS (SELECT term, count(*) AS n FROM hits GROUP BY term),
scored AS (
  SELECT h.film_id,
         round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / avg_len))), 6) AS score
  FROM hits h JOIN held USING (term) JOIN docs d ON d.film_id = h.film_id, stat GROUP BY h.film_id)
SELECT CAST(row_number() OVER (ORDER BY s.score DESC, s.film_id) AS INTEGER) AS rank, s.film_id, title, s.score
FROM scored s JOIN cur ON cur.film_id = s.film_id ORDER BY rank LIMIT 10
"""
)


def overview_ranked_search(spark: SparkSession, data_dir: str, words: tuple[str, ...] = SEARCH_WORDS, k: int = 10) -> DataFrame:
    """The ``k`` films whose overviews answer a search for ``words`` best, by BM25."""
    films = current_films(spark, data_dir).select("film_id", "title", "overview")
    best = top_k(ranked(films, "overview", words).select("film_id", "title", "score"), [F.col("score").desc(), F.col("film_id").asc()], k)
    listed = best.agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("last"), "film_id", "title", "score"))).alias("films"))
    return listed.select(F.posexplode("films").alias("at", "film")).select((F.col("at") + 1).alias("rank"), "film.film_id", "film.title", "film.score")
