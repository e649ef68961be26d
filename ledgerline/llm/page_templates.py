"""Main text of web pages by deducing each host's template.

Pages of one host come from a template, so its tags and fixed texts occur
equally often on each of them. For every token of a host (an element with the
elements around it, or a text block with its element) the occurrence vector
over the host's pages is summed up in a fingerprint; tokens with equal vectors
form an equivalence class. A class is valid if it is large, holds elements and
covers most pages of the host. The valid classes, nested by their elements, are
the template: its texts are fixed parts, and what lies between is a slot.

The article is found by what the slots hold. From the outermost element inwards,
the search follows the element with most of the changing text outside links, and
stops before it would leave the page's title behind. Names such as ``article`` or
``sidebar`` only refine this, and stand in for it on hosts without a template.

Vectors are summed by Spark's partial aggregation, so a host with very many
pages is never gathered in one task. Only tokens on most pages of a host are, and
there are no more of these than a page is long.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.documents import field
from ledgerline.session import configure
from ledgerline.sources.storage import stored
from ledgerline.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br img".split()
)
#: Elements that never hold the article's own text.
_ASIDE = frozenset("nav footer aside form button select dialog head menu".split())
#: Words in a class, id or role that mark such an element.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu nav navbar navigation newsletter notice notices popup promo related reply replies "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in one name (post-comments, sidebar-left); others give it another sense (has-sidebar).
_PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons container entry form global group inner item items left links list main outer page panel "
    "post posts primary right secondary section side site slot top widgets wrap wrapper".split()
)
_ARTICLE = frozenset(("article", "main"))
#: Elements that hold the article or all of the page, whatever their class says.
_WHOLE = _ARTICLE | {"html", "body"}
#: Elements that hold a single block of text and never a whole article.
_SINGLE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split())
#: Tokens that an equivalence class needs, or it may be chance.
_LEAST_CLASS = 3


class Block(NamedTuple):
    """A block of text: its place names the elements around it."""

    place: str
    text: str
    aside: bool
    article: bool
    #: Characters outside links.
    plain: int


def _is_aside(name: str, marks: str, within_article: bool) -> bool:
    if name in _WHOLE or name == "header" and within_article:
        return False
    if name in _ASIDE or name == "header":
        return True
    for mark in marks.split():
        words = set(re.findall(r"[a-z]+", mark))
        if within_article:
            words.discard("header")  # it holds the title, like the element
        if words <= _ASIDE_WORDS | _PLACE_WORDS and words & _ASIDE_WORDS:
            return True
    return False


def read_blocks(page: str) -> tuple[list[Block], list[tuple[str, str]]]:
    """Text blocks, and the place and name of every element.

    Unclosed elements end with their parent. Numbers in a class or id are left out of
    the place, since they often number the pages.
    """
    blocks: list[Block] = []
    elements: list[tuple[str, str]] = []
    open_: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    held: list[str] = []
    plain, linked = 0, False

    def hold(text: str) -> None:
        nonlocal plain
        held.append(text)
        plain += 0 if linked else len(text.strip())

    def close_block() -> None:
        nonlocal plain, linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            _, place, aside, article = open_[-1]
            blocks.append(Block(place, text, aside, article, plain))
        held.clear()
        plain, linked = 0, False

    at = 0
    for found in _MARKUP.finditer(page):
        hold(page[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if name == "br":
            held.append(" ")
        elif name == "a":
            linked = not found[2]
        if not name or name in _INLINE:
            continue
        close_block()
        if found[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                del open_[depth:]
            continue
        if name == "p":  # a paragraph ends the one before it
            while open_[-1][0] == "p":
                open_.pop()
        _, place, aside, article = open_[-1]
        marks = " ".join("".join(m) for m in _MARKS.findall(found[4])).lower()
        place = f"{place}/{name}.{re.sub(r'[0-9/]+', '', marks)}"
        elements.append((place, name))
        if name not in _VOID and not found[4].endswith("/"):
            open_.append((name, place, aside or _is_aside(name, marks, article), article or name in _ARTICLE))
    hold(page[at:])
    close_block()
    return blocks, elements


def _token(place: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{place}\n{text}".encode("utf-8", "surrogatepass")) >> 1


def _outer(place: str) -> str:
    return place.rpartition("/")[0]


#: One row per page and token. ``name`` is the element's, null for a text; ``outer`` is the token of the
#: element around it; ``plain`` counts the characters in it that are outside links and asides.
_TOKENS = "host string, page long, token long, name string, outer long, times int, plain long"


def _page_tokens(page: str) -> Iterator[tuple]:
    """(token, name, outer, times, plain) of a page."""
    blocks, elements = read_blocks(page)
    inside: Counter[str] = Counter()
    texts: dict[tuple[str, str], list[int]] = {}
    for block in blocks:
        plain = 0 if block.aside else block.plain
        text = texts.setdefault((block.place, block.text), [0, 0])
        text[0] += 1
        text[1] += plain
        inside[block.place] += plain
    for place in sorted(set(place for place, _ in elements) | set(inside), key=lambda p: -p.count("/")):
        if place:
            inside[_outer(place)] += inside[place]
    for (place, name), times in Counter(elements).items():
        yield _token(place, ""), name, _token(_outer(place), ""), times, inside[place]
    for (place, text), (times, plain) in texts.items():
        yield _token(place, text), None, _token(place, ""), times, plain


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64()]
    names = ["host", "page", "token", "name", "outer", "times", "plain"]
    for batch in batches:
        for host, page, text in zip(*(batch.column(c) for c in ("host", "page", "html"))):
            columns = list(zip(*_page_tokens(text.as_py() or "")))
            if columns:
                n = len(columns[0])
                columns = [[host.as_py()] * n, [page.as_py()] * n, *columns]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _find_article(frequent: dict[int, dict], template: dict[int, dict]) -> int | None:
    """The template's element around the article, or none if no element holds most of the text."""
    inner = defaultdict(list)
    for element in template.values():
        if element["name"]:
            outer = element["outer"]
            while outer in frequent and outer not in template:
                outer = frequent[outer]["outer"]
            inner[outer if outer in template else None].append(element)
    around_title = set()
    for element in frequent.values():
        if element["name"] == "h1" and element["plain"] > 0:
            around_title.add(None)
            at = element["token"]
            while at in frequent:
                around_title.add(at)
                at = frequent[at]["outer"]
    found, text = None, sum(e["plain"] for e in inner[None])
    while inner[found]:
        most = max(inner[found], key=lambda e: (e["plain"], e["token"]))
        leaves_title = found in around_title and most["token"] not in around_title
        if leaves_title or most["name"] in _SINGLE or most["times"] > 1 or 2 * most["plain"] <= text:
            break
        found, text = most["token"], most["plain"]
    return found


def _nest_template(tokens: pa.Table) -> pa.Table:
    """The template of one host, from the tokens on most of its pages."""
    frequent = {t["token"]: t for t in tokens.to_pylist()}
    classes = defaultdict(list)
    for token in frequent.values():
        classes[token["pages"], token["vector"]].append(token)
    valid = [c for c in classes.values() if len(c) >= _LEAST_CLASS and any(t["name"] for t in c)]
    template = {t["token"]: t for c in valid for t in c}
    fixed = [t for t in template.values() if not t["name"]]
    for text in fixed:  # what stays is the text of slots
        at = text["outer"]
        while at in frequent:
            frequent[at]["plain"] -= text["plain"]
            at = frequent[at]["outer"]
    return pa.table({
        "host": tokens["host"].slice(0, 1),
        "fixed": pa.array([[t["token"] for t in fixed]], pa.list_(pa.int64())),
        "article": pa.array([_find_article(frequent, template)], pa.int64()),
    })


def host_templates(pages: DataFrame, least_pages: int = 5, coverage: float = 0.9) -> DataFrame:
    """(host, fixed, article): the tokens of the fixed texts in each host's template,
    and of the element that holds the article (null if none stands out).

    ``pages`` holds host, page (a number that is the same for equal html alone) and
    html. Copies count as one page, since all their texts would look fixed. Hosts
    with under ``least_pages`` different pages show no template and have no row.
    """
    pages = pages.groupBy("host", "page").agg(F.first("html").alias("html"))
    part = F.xxhash64("page", "times").cast("decimal(20,0)")
    vectors = (
        pages.mapInArrow(_count_tokens, _TOKENS).groupBy("host", "token", "name", "outer")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum(part).alias("vector"), F.max("times").alias("times"), F.sum("plain").alias("plain"))
        .where(F.col("pages") >= coverage * least_pages)  # so few are left that a large host fits into one task
    )
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages")).where(F.col("all_pages") >= least_pages)
    frequent = vectors.join(sizes, "host").where(F.col("pages") >= coverage * F.col("all_pages"))
    return frequent.groupBy("host").applyInArrow(_nest_template, "host string, fixed array<long>, article long")


def main_text(page: str, fixed: frozenset[int] = frozenset(), article: int | None = None) -> str:
    """The article's blocks, one a line, without the template's ``fixed`` texts.

    The article is the template's element ``article``; on a page without it, the
    page's own article element, or else all blocks outside asides.
    """
    blocks, elements = read_blocks(page)
    blocks = [b for b in blocks if not b.aside]
    if article is not None:
        place = next((p for p in dict.fromkeys(p for p, _ in elements) if _token(p, "") == article), "")
        blocks = [b for b in blocks if f"{b.place}/".startswith(f"{place}/")]
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    return "\n".join(b.text for b in blocks if not fixed or _token(b.place, b.text) not in fixed)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars.

    A null or empty page has an empty text. A null url belongs to no host, and
    pages without a template are read by their elements alone.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]+)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    numbered = hosted.select("host", F.xxhash64("html").alias("page"), "html").where("host != ''")
    templates = stored(host_templates(numbered))  # its size is then known: the pages stay in place if it is small

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = zip(*(batch.column(c).to_pylist() for c in ("fixed", "article")))
            texts = [main_text(h.as_py() or "", frozenset(f or ()), a) for h, (f, a) in zip(batch.column("html"), known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                schema.names,
            )

    schema = T.StructType([field(pages, "page_id"), field(pages, "url")]).add("text", "string").add("n_chars", "long")
    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "fixed", "article").mapInArrow(extract, schema)


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(configure(spark), folder, "pages"))
