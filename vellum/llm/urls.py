"""URL filtering by stated rules and by mined combinations of URL parts.

Stated rules name a host and the start of a path.  They also serve as labels:
among the URLs that they decide, FP-growth mines the combinations of URL tokens
that go with a blocked page.  URLs that no stated rule decides are what mined rules
are for, so they say nothing there.  Tokens that the stated rules themselves are
made of are left out: they would only repeat those rules without their limits.

A part of the URLs is held out, and a combination becomes a rule only if it is
right on those too.  There, a URL on the host of a blocking rule but outside its
path counts as not blocked: who blocks a part of a host spares the rest, and
without this, a host with blocking rules only would seem to be blocked as a whole.

A mined rule is filed under its rarest token, so a URL is compared only with the
rules filed under the tokens it has.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of

#: A combination must be found in this share of the URLs learned from, and this share of its URLs must be blocked.
SUPPORT = 0.01
CONFIDENCE = 0.95
#: One URL in so many is held out, and a rule must be right on at least LEAST_TESTED of those.
HELD_OUT = 2
LEAST_TESTED = 5
_BLOCKED = "blocked"


class Rule(NamedTuple):
    """What to do with URLs of a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str


def _host_and_path(url: Column) -> tuple[Column, Column]:
    parts = "://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def _tokens(host: Column, path: Column) -> Column:
    """Host labels and path words, marked apart."""
    host = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    path = F.transform(F.split(path, "[^A-Za-z0-9]+"), lambda t: F.concat(F.lit("path:"), F.lower(t)))
    return F.array_distinct(F.filter(F.concat(host, path), lambda t: ~t.endswith(":")))


def _fitting(rules: list[list[str]]) -> Column:
    """Those of the rules whose tokens are all among the column ``tokens``."""
    uses = Counter(t for r in rules for t in r)
    filed: dict[str, list[list[str]]] = {}
    for rule in rules:
        filed.setdefault(min(rule, key=lambda t: (uses[t], t)), []).append(rule)
    index = F.from_json(F.lit(json.dumps(filed)), "map<string, array<array<string>>>")
    near = F.flatten(F.transform("tokens", lambda t: F.coalesce(index[t], F.array().cast("array<array<string>>"))))
    return F.filter(near, lambda r: F.size(F.array_except(r, F.col("tokens"))) == 0)


def mine_rules(urls: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> list[list[str]]:
    """Token combinations that go with blocked URLs, without those that contain a shorter one.

    ``urls`` has the columns ``tokens``, ``stated`` (allow, block or null), ``spared``
    (whether a blocking rule leaves the URL out) and ``held_out``.  The support bounds
    how many combinations there can be, whatever the number of URLs.
    """
    blocked = F.coalesce(F.col("stated") == "block", F.lit(False))
    learned = urls.where(F.col("stated").isNotNull() & ~F.col("held_out"))
    baskets = learned.select(F.when(blocked, F.concat("tokens", F.array(F.lit(_BLOCKED)))).otherwise(F.col("tokens")).alias("items"))
    if not baskets.where("size(items) > 0").take(1):
        return []
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED))).select("antecedent").collect()
    if not found:
        return []
    tested = urls.where(F.col("held_out") & (F.col("stated").isNotNull() | F.col("spared")))
    right = (
        tested.select(blocked.cast("int").alias("blocked"), F.explode(_fitting([sorted(r.antecedent) for r in found])).alias("rule"))
        .groupBy("rule").agg(F.avg("blocked").alias("share"), F.sum("blocked").alias("n"))
        .where((F.col("share") >= confidence) & (F.col("n") >= LEAST_TESTED)).collect()
    )
    shortest: list[list[str]] = []
    for rule in sorted((r.rule for r in right), key=lambda r: (len(r), r)):
        if not any(set(s) <= set(rule) for s in shortest):
            shortest.append(rule)
    return shortest


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every URL.

    Of the stated rules that fit, the longest decides.  Other URLs are blocked if
    they have all tokens of a mined rule, and allowed if not.  Returns one row for
    each row of ``pages``: id, ``host`` (lower case), ``path``, ``rule`` (host and path
    of the stated rule, else null), ``mined`` (the mined rule's tokens, else
    null) and ``verdict``.

    A null URL, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows are judged alike; other columns are ignored.
    """
    host, path = _host_and_path(F.col(url_column))
    urls = pages.select(key_of(id_column).alias("key"), host.alias("host"), path.alias("path"))
    stated, verdict, near = F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(False)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        on_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = on_host & F.col("path").startswith(rule.path)
        stated, verdict = F.when(fits, rule.host + rule.path).otherwise(stated), F.when(fits, rule.verdict).otherwise(verdict)
        near = near | on_host if rule.verdict == "block" else near
    urls = urls.select("*", stated.alias("rule"), verdict.alias("stated"), (near & verdict.isNull()).alias("spared"), _tokens(F.col("host"), F.col("path")).alias("tokens"))

    held_out = F.xxhash64("host", "path") % HELD_OUT == 0
    own = F.flatten(F.array(F.array().cast("array<string>"), *[_tokens(F.lit(r.host), F.lit(r.path)) for r in rules]))
    mined = mine_rules(urls.select(F.array_except("tokens", own).alias("tokens"), "stated", "spared", held_out.alias("held_out")))
    hit = F.get(_fitting(mined), F.lit(0))
    judged = urls.withColumn("mined", F.when(F.col("stated").isNull(), hit))
    decided = F.coalesce("stated", F.when(F.col("mined").isNotNull(), "block").otherwise("allow"))
    return judged.select(id_of("key").alias(id_column), "host", "path", "rule", "mined", decided.alias("verdict"))
