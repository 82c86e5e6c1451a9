"""Term and proximity search over a text column.

The positional index is a table ``(term, id, positions)``.  Because a
document's tokens all come from one row, building it never needs more than
the documents' own partitioning: rows are exploded to ``(id, pos, term)`` and
grouped by ``(id, term)``, which Spark satisfies with the existing hash
partitioning on ``id`` when there is one.  Single-term and proximity matches
are evaluated inside each row with higher-order array functions, so they need
no join or shuffle at all and cost linear time per document.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import tokens

#: Only ASCII letters are folded, as in the tokens.
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def postings(docs: DataFrame, id_col: str, text_col: str, term_col: str = "term", positions_col: str = "positions") -> DataFrame:
    """One row per (term, document): the sorted 0-based token positions of the term."""
    exploded = docs.select(F.col(id_col), F.posexplode(tokens(text_col)).alias("pos", term_col))
    grouped = exploded.groupBy(id_col, term_col).agg(
        F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias(positions_col)
    )
    return grouped.select(term_col, id_col, positions_col)


def contains_term(text_col: str, term: str) -> Column:
    """True when the text holds ``term`` as a whole token."""
    return F.coalesce(F.array_contains(tokens(text_col), F.lit(term)), F.lit(False))


def near(text_col: str, a: str, b: str, gap: int = 5) -> Column:
    """True when some token ``a`` and some token ``b`` are 1 to ``gap + 1`` positions apart.

    One left-to-right fold over the tokens remembers the last position of
    each word; the closest pair always involves the most recent occurrence of
    the other word, so the check is linear in the document length and the
    token array is built once.
    """
    reach = gap + 1
    far = F.lit(-(1 << 30))
    start = F.struct(F.lit(0).alias("i"), far.alias("la"), far.alias("lb"), F.lit(False).alias("hit"))

    def step(acc: Column, tok: Column) -> Column:
        i, la, lb, hit = acc["i"], acc["la"], acc["lb"], acc["hit"]
        is_a, is_b = tok == F.lit(a), tok == F.lit(b)
        close_to_b = is_a & ((i - lb) <= reach)
        close_to_a = is_b & ((i - la) <= reach)
        return F.struct(
            (i + 1).alias("i"),
            F.when(is_a, i).otherwise(la).alias("la"),
            F.when(is_b, i).otherwise(lb).alias("lb"),
            (hit | close_to_b | close_to_a).alias("hit"),
        )

    folded = F.aggregate(tokens(text_col), start, step, lambda acc: acc["hit"])
    return F.coalesce(folded, F.lit(False))


def match_term(docs: DataFrame, id_col: str, text_col: str, term: str) -> DataFrame:
    """One row: the term and the number of distinct documents holding it as a token."""
    hits = docs.where(contains_term(text_col, term))
    return hits.agg(F.lit(term).alias("term"), F.count_distinct(F.col(id_col)).alias("film_count"))


def match_near(docs: DataFrame, id_col: str, text_col: str, a: str, b: str, gap: int = 5) -> DataFrame:
    """Ids of documents where ``a`` and ``b`` occur within ``gap`` tokens of each other, either order."""
    return docs.where(near(text_col, a, b, gap)).select(id_col).distinct()


def ranked(docs: DataFrame, text_col: str, words: Sequence[str], k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``docs`` that hold any of ``words`` as a token, with their BM25 ``score`` rounded to 6 decimals.

    Null texts are left out of all counts.  The words are counted inside each row;
    the numbers of documents and their mean length come from one aggregate, inlined
    as a scalar subquery, so nothing is shuffled but that.
    """
    terms = list(dict.fromkeys(w.translate(LOWER) for w in words))
    times = lambda found, word: F.size(found) - F.size(F.array_remove(found, word))
    # An array of one element gives the tokens a name, so a text is taken apart once.
    found = F.transform(F.array(tokens(text_col)), lambda t: F.struct(F.size(t).alias("len"), *[times(t, w).alias(f"f{i}") for i, w in enumerate(terms)]))[0]
    counted = docs.where(F.col(text_col).isNotNull()).withColumn("_found", found)
    stats = counted.agg(F.struct(F.count("*").alias("n"), F.avg("_found.len").alias("len"), *[F.count_if(F.col(f"_found.f{i}") > 0).alias(f"n{i}") for i in range(len(terms))])).scalar()
    score = F.lit(0.0)
    for i in range(len(terms)):
        n, f = stats[f"n{i}"], F.col(f"_found.f{i}")
        weight = F.log(1 + (stats["n"] - n + 0.5) / (n + 0.5))
        score = score + weight * (k1 + 1) * f / (f + k1 * (1 - b + b * F.col("_found.len") / stats["len"]))
    any_word = F.greatest(F.lit(0), F.lit(0), *[F.col(f"_found.f{i}") for i in range(len(terms))]) > 0
    return counted.where(any_word).withColumn("score", F.round(score, 6)).drop("_found")
