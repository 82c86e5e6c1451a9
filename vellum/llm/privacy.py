"""Personal data in texts, and the words that give it away.

Addresses and numbers come from patterns.  Removing them is not enough if a word
next to them, such as a rare surname, points to the same person elsewhere.  So the
whole corpus is asked how much each word near personal data says about it: knowing
the word raises the probability of the address or number from its share of all texts
to its share of the texts with the word.  The gain in bits, divided by the bits
needed to name the address or number outright, is what the word discloses.  Above one threshold a
word is replaced by a general term, above a higher one it is removed.

Everything here is made of Spark SQL functions.  Positions count characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of, saved
from vellum.llm.matches import AROUND, SPANS, spans
from vellum.operators.iteration import small_side

# The patterns are written so that no start is tried twice: possessive runs never
# give back, and a run is only entered at its start or right after the last match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"

#: What of the information about an address or number a word may disclose.
GENERALISE, REMOVE = 0.9, 0.98
#: A word must be found next to the same address or number in so many different surroundings.
SURROUNDINGS = 3
WORD = r"\p{L}{4,}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether 13 to 19 digits end in their Luhn check digit."""
    digits = _digits(value)
    length = F.length(digits)
    digit = lambda i: F.substring(digits, length - i, F.lit(1)).cast("int")
    total = lambda: F.aggregate(
        F.sequence(F.lit(0), length - 1), F.lit(0), lambda s, i: s + F.when(i % 2 == 0, digit(i)).otherwise(2 * digit(i) - F.when(digit(i) > 4, 9).otherwise(0))
    )
    return F.when(length.between(13, 19), total() % 10 == 0).otherwise(False)


#: Pattern by kind, and what a match must fulfil, in the order in which kinds are listed.
KINDS = {
    "email": (EMAIL, lambda value: F.lit(True)),
    "ip": (IP, lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": (CARD, _passes_luhn),
    "phone": (PHONE, lambda value: F.length(_digits(value)).between(9, 15)),
}


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def disclosures(mentions: DataFrame, texts: DataFrame, least: float = GENERALISE) -> DataFrame:
    """The words that disclose at least the share ``least`` of some personal data.

    ``mentions`` has the hash ``content`` of a text, the ``entity`` found there and
    the words ``before`` and ``after`` it; ``texts`` has every ``row``, its
    ``content`` and ``text``.  Returns a row for each ``row`` and ``term`` in it, with
    the greatest share that the term discloses.  Copies of a text count once.
    """
    # A word cut off where the surroundings end is left out.
    before = F.when(F.length("before") == AROUND, F.regexp_replace("before", r"^\p{L}+", "")).otherwise(F.col("before"))
    after = F.when(F.length("after") == AROUND, F.regexp_replace("after", r"\p{L}+$", "")).otherwise(F.col("after"))
    near = mentions.select("entity", "content", F.concat_ws(" ", before, after).alias("near"))
    near = near.select("entity", "content", _words(F.col("near")).alias("words")).select("*", F.explode("words").alias("term"))
    # The least hash of the other words is mostly the same in near copies, and hardly ever in unrelated texts.
    near = near.withColumn("place", F.array_min(F.transform(F.array_remove("words", F.col("term")), lambda w: F.xxhash64(w))))
    everything = texts.select(F.count_distinct("content")).scalar()
    rarity = F.log2(everything / F.col("with_entity"))

    def disclosed(with_term: str) -> Column:
        return F.when(rarity > 0, F.log2(F.col("both") * everything / (F.col(with_term) * F.col("with_entity"))) / rarity)

    pairs = near.groupBy("entity", "term").agg(F.count_distinct("place").alias("places"), F.count_distinct("content").alias("both")).where(F.col("places") >= SURROUNDINGS)
    with_entity = mentions.groupBy("entity").agg(F.count_distinct("content").alias("with_entity"))
    # A term is in at least the texts that have it near any personal data, which rules out common words at once.
    at_least = near.groupBy("term").agg(F.count_distinct("content").alias("at_least"))
    pairs = saved(pairs.join(with_entity, "entity").join(at_least, "term").where(disclosed("at_least") >= least), "disclosing-pairs")
    held = texts.select("row", "content", F.explode(_words(F.col("text"))).alias("term")).join(small_side(pairs.select("term").distinct()), "term")
    held = saved(held, "disclosing-words")
    with_term = held.groupBy("term").agg(F.count_distinct("content").alias("with_term"))
    terms = pairs.join(with_term, "term").groupBy("term").agg(F.max(disclosed("with_term")).alias("disclosed"))
    return held.select("row", "term").distinct().join(terms.where(F.col("disclosed") >= least), "term")


def _listed(found: Column) -> Column:
    """Without values, ordered by kind and start; added kinds last."""
    names = F.array(*[F.lit(k) for k in [*KINDS, "general", "removed"]])
    keyed = F.transform(found, lambda s: F.struct(F.array_position(names, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data, and words that disclose it, in every text.

    Returns one row for each row of ``docs``: the id, ``base`` (e-mail and IP
    addresses, card and phone numbers) and ``spans`` (those and the words that lie
    outside them, as kinds ``general`` or ``removed``), both as arrays of kind, start
    and end, ordered by kind and start.  Words have four letters or more, in any case.

    A null text is empty.  Rows that share an id each keep their own findings.  Other
    columns are ignored.
    """
    texts = docs.select(key_of(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.select("key", F.xxhash64("key", "text").alias("row"), F.xxhash64("text").alias("content"), "text")
    base = F.concat(*[spans(F.col("text"), pattern, kind, keep) for kind, (pattern, keep) in KINDS.items()])
    found = saved(texts.select("key", "row", "content", base.alias("base")), "personal-data")
    mentions = found.select("content", F.explode("base").alias("span")).select("content", F.xxhash64("span.kind", "span.value").alias("entity"), "span.before", "span.after")
    telling = disclosures(mentions, texts)
    telling = telling.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", F.col("disclosed") >= REMOVE))).alias("telling"))
    words = spans(F.col("text"), WORD, "general", lambda value: F.map_contains_key("telling", F.lower(value)))
    renamed = F.transform(words, lambda s: F.struct(F.when(F.col("telling")[F.lower(s["value"])], "removed").otherwise(s["kind"]).alias("kind"), *[s[n].alias(n) for n in ("start", "end", "value", "before", "after")]))
    added = texts.join(telling, "row").groupBy("row").agg(F.first(renamed).alias("words"))
    apart = F.filter("words", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    everything = F.concat("base", F.coalesce(apart, F.array().cast(SPANS)))
    return found.join(added, "row", "left").select(id_of("key").alias(id_column), _listed(F.col("base")).alias("base"), _listed(everything).alias("spans"))


def sanitise(text: Column, found: Column) -> Column:
    """The text with personal data replaced by its kind, general words by ``[word]`` and removed ones by nothing."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(seen: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "removed", "").when(s["kind"] == "general", "[word]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        piece = F.concat(F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), label)
        pieces = F.when(s["start"] >= seen["at"], F.concat(seen["pieces"], F.array(piece))).otherwise(seen["pieces"])
        return F.struct(pieces.alias("pieces"), F.greatest(seen["at"], s["end"]).alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).alias("at"))
    return F.aggregate(ordered, start, cut, lambda seen: F.concat(F.array_join(seen["pieces"], ""), F.substring(text, seen["at"] + 1, F.length(text))))
