"""Allow and block URLs by many pattern rules while testing only a few per URL.

A rule names a host, which covers its subdomains, and the start of a path.
Each rule is filed under the rarest of its literal tokens among the URLs at
hand.  A URL's own tokens fetch the rules filed under them, and only those run
their regular expression.  The longest rule that fits decides.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules up to this many characters in all are sent to every task; beyond it they are shuffled.
BROADCAST_CHARS = 8_000_000

FILED_RULES = "array<struct<rule_verdict string, rule string, regex string, listed int, token string>>"

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and a path start, like ``example.com/news/``."""

    verdict: str
    pattern: str

    @property
    def regex(self) -> str:
        """Matches the ``host`` and ``path`` of a URL written one after the other."""
        host, slash, path = self.pattern.partition("/")
        return rf"^(?:[^/?#]*\.)?{re.escape(host)}{re.escape(slash + path) if slash else '(?=/|$)'}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every fitting URL holds; one at the very end may go on in the URL.

        Without any, the rule is filed under the empty token, which every URL gets.
        """
        return re.findall(rf"{TOKEN}(?![A-Za-z0-9]|$)", self.pattern) or [""]


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rule`` is the longest pattern that fits, the first listed among equals,
    or null; the verdict is then ``otherwise``.  A null URL, or one without
    ``://``, has an empty host and path and fits no rule.  Repeated rows stay.
    """
    place = F.concat("host", "path")
    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).drop("rule", "verdict")
    places = judged.select(place.alias("place")).distinct()
    tokens = F.concat(F.array(F.lit("")), F.regexp_extract_all("place", F.lit(f"({TOKEN})")))
    found = places.select("place", F.explode(F.array_distinct(tokens)).alias("token"))

    listed = json.dumps([{"rule_verdict": r.verdict, "rule": r.pattern, "regex": r.regex, "listed": -i, "token": token}
                         for i, r in enumerate(rules) for token in r.tokens])
    filed = pages.sparkSession.range(1).select(F.inline(F.from_json(F.lit(listed), FILED_RULES)))
    small = sum(len(r.pattern) for r in rules) <= BROADCAST_CHARS
    sent = F.broadcast if small else (lambda frame: frame)
    uses = found.join(sent(filed.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("uses"))
    index = (filed.join(uses, "token", "left").groupBy("rule_verdict", "rule", "regex", "listed")
             .agg(F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")).alias("token")))
    fits = found.join(sent(index), "token")
    best = (fits.where(F.regexp_like("place", F.col("regex"))).groupBy("place")
            .agg(F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), "listed")).alias("best")))
    own = judged.columns
    joined = judged.select(F.struct("*").alias("page"), place.alias("place")).join(best, "place", "left")
    return joined.select(*[F.col("page")[name].alias(name) for name in own], F.col("best.rule").alias("rule"),
                         F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"))
