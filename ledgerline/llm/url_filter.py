"""URL filter: allow and block rules first, then a weighted vocabulary.

A rule names a host and the start of a path (``example.org/es/``). It fits the
host and its subdomains; the longest rule that fits decides. Where none does,
the words of the URL decide. An Aho-Corasick automaton finds all terms of the
vocabulary in one pass over the URL, however many there are. A hit counts only
between characters that are neither letters nor digits, so ``sussex`` holds no
``sex``. One strict term blocks a URL. Soft terms are harmless alone: it takes
several different ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import configure
from ledgerline.sources.tables import read_table

#: Terms that block a URL alone: adult content, gambling, spam.
STRICT_TERMS = (
    "adult", "camgirls", "casino", "escorts", "gambling", "hentai", "jackpot", "nude", "phishing",
    "poker", "porn", "porno", "roulette", "sex", "slots", "spam", "viagra", "warez", "xxx",
)
#: Terms that block a URL only together: advertising, dealing and offers.
SOFT_TERMS = (
    "ads", "banner", "bet", "bets", "bonus", "cheap", "click", "crack", "deals", "discount", "free", "girls",
    "hot", "keygen", "loan", "lottery", "meds", "pills", "popup", "prize", "promo", "serial", "track", "win", "winner",
)
ALLOW_RULES = ("org/", "com/fr/")
BLOCK_RULES = ("example.org/es/", "example.org/en/1", "com/de/")

_PARTS = re.compile(r"([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without ``://``."""
    _, mark, rest = (url or "").partition("://")
    host, path = _PARTS.match(rest).groups() if mark else ("", "")
    return host.translate(_LOWER), path


class Rules:
    """Allow and block rules, looked up by host suffix."""

    def __init__(self, allow: Iterable[str], block: Iterable[str]):
        self.by_host: dict[str, dict[str, str]] = {}
        for verdict, rules in (("allow", allow), ("block", block)):
            for rule in rules:
                host, slash, path = rule.partition("/")
                self.by_host.setdefault(host.translate(_LOWER), {})[slash + path] = verdict
        self.lengths = {host: sorted({len(p) for p in paths}, reverse=True) for host, paths in self.by_host.items()}

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict. Of two equally long ones the longer
        host wins; a rule that is both allowed and blocked blocks."""
        found, suffix = (None, None), host
        while suffix:
            for length in self.lengths.get(suffix, ()):
                verdict = self.by_host[suffix].get(path[:length])
                if verdict:
                    if found[0] is None or len(suffix) + length > len(found[0]):
                        found = suffix + path[:length], verdict
                    break
            suffix = suffix.partition(".")[2]
        return found


class Vocabulary:
    """Strict and soft terms in one automaton."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        for kind, terms in ((1, soft), (0, strict)):
            for term in terms:
                self.automaton.add_word(term, (kind, term))
        self.automaton.make_automaton()

    def hits(self, url: str) -> tuple[list[str], list[str]]:
        """The different strict and soft terms in the URL, sorted. Case does not matter."""
        text = f" {url.translate(_LOWER)} "
        found: tuple[set[str], set[str]] = (set(), set())
        for end, (kind, term) in self.automaton.iter(text) if len(self.automaton) else ():
            if not (text[end - len(term)].isalnum() or text[end + 1].isalnum()):
                found[kind].add(term)
        return sorted(found[0]), sorted(found[1])


_SCHEMA = "host string, path string, rule string, verdict string, strict_hits array<string>, soft_hits array<string>"


def judge_urls(
    pages: DataFrame,
    allow: Iterable[str] = ALLOW_RULES,
    block: Iterable[str] = BLOCK_RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    least_soft: int = 2,
) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): host, path, the rule that fits
    (null if none), ``verdict`` (allow or block) and the terms found.

    A null URL has an empty host and path and no terms: it is allowed. Repeated
    rows are judged alike, other columns are ignored, an empty table gives no rows.
    Nothing is shuffled: each URL is judged where it is read.
    """
    lists = [list(x) for x in (allow, block, strict, soft)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, vocabulary = Rules(*lists[:2]), Vocabulary(*lists[2:])
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, verdict = rules.find(host, path)
                hard, light = vocabulary.hits(url or "")
                if verdict is None:
                    verdict = "block" if hard or len(light) >= least_soft else "allow"
                rows.append((host, path, rule, verdict, hard, light))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.string()] * 4 + [pa.list_(pa.string())] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["page_id", *[part.split()[0] for part in _SCHEMA.split(", ")]],
            )

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"page_id {kind}, {_SCHEMA}")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    return judge_urls(read_table(configure(spark), folder, "pages"))
