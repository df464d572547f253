"""URL filter: domain rules first, then a weighted vocabulary counted with Aho-Corasick.

One automaton holds all terms, so a URL is read once whatever the vocabulary's
size.  A term counts where it stands alone, that is, not inside a longer run of
letters.  A URL is blocked for one strict term anywhere in it, or for ``soft_limit``
distinct soft ones before its query, as queries hold what visitors and trackers append.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodica.llm.batches import struct_array

#: Terms that mark a site for themselves: adult content, gambling, unlicensed drugs, pirated software, spam and ads.
STRICT_TERMS = (
    "porn", "porno", "xxx", "hentai", "escorts", "camgirls", "casino", "casinos", "jackpot", "sportsbook",
    "viagra", "cialis", "warez", "keygen", "phishing", "malware", "spam", "adserver",
)
#: Terms that are harmless one by one and telling together.
SOFT_TERMS = (
    "adult", "sex", "nude", "cam", "girls", "hot", "bet", "bets", "betting", "poker", "slots", "win", "bonus",
    "free", "cheap", "pills", "pharmacy", "discount", "deal", "loan", "loans", "crack", "torrent", "download",
    "farm", "ads", "track", "tracker", "popup", "click", "x",
)


#: The start of an escape that was escaped again, as in a URL handed on inside another one's query.
ESCAPED_AGAIN = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")


@dataclass(frozen=True)
class DomainRule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Terms in lower case; ``soft_limit`` distinct soft terms weigh as much as a strict one."""

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_limit: int = 2


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[DomainRule, ...]) -> Column:
    """(name, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), len(rule.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def readable(part: str) -> str:
    """Part of a URL in lower case, with the characters its escapes stand for."""
    return (unquote(ESCAPED_AGAIN.sub("%", part)) if "%" in part else part).lower()


def count_terms(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Distinct strict terms that stand alone in a URL, and distinct soft ones that do before ``?`` or ``#``."""
    before_query = re.match(r"[^?#]*", url)[0]
    address = readable(before_query)
    lower = address + readable(url[len(before_query):])
    found = set()
    for last, (term, strict) in automaton.iter(lower):
        first = last - len(term) + 1
        if ((strict or last < len(address)) and not (first and lower[first - 1].isalpha())
                and not lower[last + 1:last + 2].isalpha()):
            found.add((term, strict))
    strict = sum(kind for _, kind in found)
    return strict, len(found) - strict


def term_counts(url: Column, vocabulary: Vocabulary) -> Column:
    """(strict, soft): the ``count_terms`` of a URL; null counts as empty."""
    kind = pa.struct([("strict", pa.int64()), ("soft", pa.int64())])

    @F.arrow_udf("struct<strict: bigint, soft: bigint>")
    def count(column: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for terms, strict in ((vocabulary.soft, False), (vocabulary.strict, True)):
            for term in terms:
                automaton.add_word(term, (term, strict))
        automaton.make_automaton()
        counts = [count_terms(url, automaton) for url in column.to_pylist()]
        return struct_array(kind, [[strict for strict, _ in counts], [soft for _, soft in counts]])

    return count(F.coalesce(url.cast("string"), F.lit("")))


def judge_urls(pages: DataFrame, rules: tuple[DomainRule, ...], vocabulary: Vocabulary = Vocabulary(),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule``, ``strict_terms``, ``soft_terms`` and ``verdict``.

    The longest matching rule decides; without one the terms do.  URLs that are
    null or have no ``://`` get an empty host and path, so only terms judge them.
    Repeated rows are judged one by one; other columns are ignored, whatever their names.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"),
                         term_counts(F.col(url_col), vocabulary).alias("terms"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    rejected = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= vocabulary.soft_limit)
    return parts.select(id_col, "host", "path", rule["name"].alias("rule"), F.col("terms.strict").alias("strict_terms"),
                        F.col("terms.soft").alias("soft_terms"),
                        F.coalesce(rule["verdict"], F.when(rejected, "block").otherwise("allow")).alias("verdict"))
