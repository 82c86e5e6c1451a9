"""Credentials in texts, and how many owners each one has.

Three kinds of findings come from patterns alone.  A fourth, looser pattern finds
any long token that mixes letters and digits; most of these are harmless.  What
tells is the whole corpus: a token that turns up with many owners is an example
that people copy, one that stays with a single owner looks like a live
credential.  All findings are counted by distinct repositories and owners under
their hashes.  Of the loose ones, only those of few owners are reported; those of
the patterns are told apart by it.  A document that was copied
takes its credentials along, so near copies of one text count as one owner.

Everything here is made of Spark SQL functions.  Positions count characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of, saved

#: Pattern and least length of the part that counts, by kind, in the order in which they are listed.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
}
#: A token of 20 characters or more with a letter and a digit.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])([A-Za-z0-9+/_=-]{20,})"
#: A token with more owners than this is a copied example.
MOST_OWNERS = 1
#: Near copies of a text are told by so many minima of hashed word runs.
PRINTS = 8


def _spans(kind: str, pattern: str, group: int, least: int) -> Column:
    """Start, end and hash (of kind and value) of the matches of a pattern whose group is long enough.

    The text between matches comes from splitting it at the pattern, so a match
    starts after all pieces and matches before it.
    """
    text, regex = F.col("text"), F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), value.alias("value"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,hash:bigint>>")

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), F.xxhash64(F.lit(kind), part["value"]).alias("hash"))
        long_enough = F.length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _prints(text: Column) -> Column:
    """For each of PRINTS hash functions, the least hash of the text's runs of three words.

    Two texts have the same minimum as often as they have runs in common, so near
    copies agree in at least one of them, and unrelated texts hardly ever do.
    """
    runs = F.transform(
        F.array(F.split(text, r"\s+")),
        lambda w: F.transform(F.arrays_zip(w.alias("a"), F.slice(w, 2, F.size(w)).alias("b"), F.slice(w, 3, F.size(w)).alias("c")), lambda r: F.xxhash64(r)),
    )
    least = lambda hashes, i: F.array_min(F.transform(hashes, lambda x: F.xxhash64(x, F.lit(i))))
    return F.transform(runs, lambda h: F.array(*[least(h, i) for i in range(PRINTS)]))[0]


def _in_order(spans: Column) -> Column:
    """By start, then by kind in the order of KINDS, added ones last."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def keyed(s: Column) -> Column:
        place = F.array_position(names, s["kind"]).cast("int")
        return F.struct(s["start"].alias("start"), F.when(place == 0, len(KINDS) + 1).otherwise(place).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))

    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "source",
    owner_column: str = "source",
    most_owners: int = MOST_OWNERS,
) -> DataFrame:
    """Find credentials in every text.

    Returns one row for each row of ``docs``: the id, ``base`` (findings of the
    three patterns) and ``spans`` (those and the tokens of few owners that lie
    outside them, as kind ``owned``), both as arrays of kind, start and end,
    ordered by start and kind; and ``ownership``, which adds to each of the ``spans``
    how many ``owners`` and ``repositories`` have it and whether it is ``live``, not
    an example that many have.  Findings of the patterns stay whatever it says.

    A null text is empty.  A null repository or owner counts as one of its own.
    Rows that share an id each keep their own findings.  Copies and near copies
    of a text count once, wherever they are.  Other columns are ignored.
    """
    texts = docs.select(
        key_of(id_column).alias("key"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
    )
    base = F.concat(*[_spans(k, *rule) for k, rule in KINDS.items()])
    apart = lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    found = saved(
        texts.select("key", "repository", "owner", "text", base.alias("base"), _spans("owned", TOKEN, 1, 20).alias("tokens"))
        .withColumn("tokens", F.filter("tokens", apart))
        .withColumn("prints", F.when(F.size("base") + F.size("tokens") > 0, _prints(F.col("text"))))
        .drop("text"),
        "secret-candidates",
    )
    every = found.withColumn("hash", F.explode(F.concat("base.hash", "tokens.hash")))
    owners = (
        every.groupBy("hash", "repository", "owner").agg(F.lit(1))
        .groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    )
    # The hash function under which most copies fall together tells how many texts there are.
    originals = (
        every.select("hash", F.posexplode("prints").alias("place", "print")).distinct()
        .groupBy("hash", "place").count()
        .groupBy("hash").agg(F.min("count").alias("originals"))
    )
    few = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_owners)
    facts = owners.join(originals, "hash").select("hash", F.struct("owners", "repositories", (few | (F.col("originals") <= most_owners)).alias("live")).alias("fact"))
    facts = every.select("key", "hash").distinct().join(facts, "hash").groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("hash", "fact"))).alias("facts"))
    spans = F.concat("base", F.filter("tokens", lambda t: F.coalesce(F.col("facts")[t["hash"]]["live"], F.lit(False))))
    told = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), F.col("facts")[s["hash"]].alias("fact")))
    ownership = F.transform(F.sort_array(told), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), *[s["fact"][n].alias(n) for n in ("owners", "repositories", "live")]))
    return found.join(facts, "key", "left").select(
        id_of("key").alias(id_column), _in_order(F.col("base")).alias("base"), _in_order(spans).alias("spans"), ownership.alias("ownership")
    )


def mask(text: Column, spans: Column, label: str = "[secret]") -> Column:
    """The text with each span replaced by a label; overlapping spans count as one."""
    def cut(seen: Column, s: Column) -> Column:
        before = F.when(s["start"] >= seen["at"], F.concat(F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(label))).otherwise("")
        return F.struct(F.concat(seen["kept"], before).alias("kept"), F.greatest(seen["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, cut, lambda seen: F.concat(seen["kept"], F.substring(text, seen["at"] + 1, F.length(text))))
