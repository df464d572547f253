"""Main text of web pages: the article without the page furniture around it.

Furniture is found in two ways.  Elements whose tag, role or class says what
they are (menus, footers, adverts, comments) go at once.  Also, every block's
subtree gets a hash, Spark counts beside how many different articles of a host
each hash occurs, and subtrees that recur beside several are the site's template
and are deleted.  Paragraphs and headings go only with a block around them, so a
passage that many articles quote is no template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodica.llm.batches import joinable
from periodica.llm.url_filter import host_of
from periodica.operators.joins import broadcast_if_bounded

RAW_TEXT = re.compile(r"<(script|style|title|textarea|noscript|template|iframe|svg|math)\b[^>]*+>", re.I)
#: A tag, with signs > inside quoted values; the second pattern reads a tag to its first >.
TAG = re.compile(r"""<(/?+)([a-z][^\s/>]*+)((?:[^>=]|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""", re.I)
PLAIN_TAG = re.compile(r"<(/?+)([a-z][^\s/>]*+)([^>]*+)>", re.I)
#: Elements nested deeper belong to the one around them, as in browsers.
MAX_DEPTH = 512
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
#: A start tag ends an open element of these kinds, up to the nearest enclosing block in the second set.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
               "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
               "option": ({"option"}, {"select"})}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
                           "h5 h6 header hr main menu nav ol p pre section table ul".split())

FURNITURE_TAGS = frozenset("nav footer aside form button select dialog menu head".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
FURNITURE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead topbar footer sidebar aside widget cookie cookies "
    "consent gdpr notice notices notification banner alert popup modal overlay ad ads advert adverts advertisement "
    "advertising sponsor sponsored promo promotion comment comments disqus replies respond share sharing social related "
    "recommended newsletter subscribe subscription signup login search pagination pager copyright".split())
#: Of these, articles may speak; they name furniture only beside other such names and the words below.
TOPICS = frozenset("alert banner comment comments login notice notices notification promo promotion recommended related "
                   "replies search share sharing signup social sponsor sponsored subscription".split())
FRAME_WORDS = frozenset(
    "area article articles author bar block body bottom box button buttons container content entry footer form group head header "
    "icon icons inner item items left links list main media meta news page panel post posts reply right section site stories text "
    "thread title top wrap wrapper".split())
#: Lists of these hold articles of their own (each comment, each teaser), so they go even with an article inside.
OTHER_ARTICLES = frozenset("comment comments disqus replies related recommended".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead blockquote pre figcaption caption".split())


@dataclass
class Element:
    """An element and the run of text pieces it covers; ``furniture`` goes, ``wrapper`` only without an article in it."""

    tag: str
    furniture: bool
    wrapper: bool
    start: int
    end: int = 0
    hash: int = 0
    holds_article: bool = False
    parts: list[int] = field(default_factory=list)


@dataclass
class Page:
    """Text pieces in page order (a space at every block boundary) and the elements over them."""

    pieces: list[str] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def named_furniture(tag: str, attributes: str) -> tuple[bool, bool]:
    """(furniture, wrapper) of an element, as its tag, role, class or id name it.

    A form, or a block with a telling name, may also wrap the whole page; such
    an element is furniture only if it turns out to hold no article.
    """
    names: set[str] = set()
    for name, *values in ATTRIBUTE.findall(attributes):
        for value in re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(values)).lower().split():
            words = {word for word in re.split(r"[^a-z]+", value) if word}
            if name.lower() == "role":
                names.update(["popup"] if words & FURNITURE_ROLES else [])
            else:
                names.update(words if words <= FURNITURE_NAMES | FRAME_WORDS else words - TOPICS)
    if tag in ("html", "body"):
        return False, False
    if tag in ("article", "main"):
        return "comment" in names, False
    if not OTHER_ARTICLES.isdisjoint(names):
        return True, False
    return False, tag in FURNITURE_TAGS or not FURNITURE_NAMES.isdisjoint(names)


def tags(source: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start and end of all markup in a page, with the match of TAG for tags that matter.

    No sign is read more than a few times, whatever the page looks like: after the
    last > there are no more tags, and once a quoted value runs to the end of the
    page, quotes no longer count.
    """
    last, tag, at = source.rfind(">"), TAG, source.find("<")
    while at >= 0:
        found = None
        if source.startswith("<!--", at):
            end = source.find("-->", at + 4) + 3
            end = end if end > 2 else len(source)
        elif at > last:
            return
        elif raw := RAW_TEXT.match(source, at):
            closing = re.compile(rf"</{raw[1]}\s*+>", re.I).search(source, raw.end())
            end = closing.end() if closing else len(source)
        else:
            found = tag.match(source, at)
            if not found and tag is TAG and PLAIN_TAG.match(source, at):
                tag = PLAIN_TAG
                found = tag.match(source, at)
            end = found.end() if found else source.find(">", at) + 1 if source[at + 1] in "!?/" else at
        if end > at:
            yield at, end, found
        at = source.find("<", max(end, at + 1))


def parse(source: str) -> Page:
    """Read a page, however badly closed its elements are, in one pass."""
    page, open_ = Page(), []
    opened, too_deep = Counter(), Counter()
    digest = xxhash.xxh64_intdigest

    def text(raw: str) -> None:
        if raw:
            page.pieces.append(html.unescape(raw))
            if open_ and (plain := raw.strip()):
                open_[-1].parts.append(digest(plain))

    def close(count: int) -> None:
        for _ in range(count):
            element = open_.pop()
            opened[element.tag] -= 1
            if element.tag not in INLINE:
                page.pieces.append(" ")
            element.end = len(page.pieces)
            if element.parts:
                element.hash = digest(f"{element.tag} {element.parts}") >> 1
                if open_:
                    open_[-1].parts.append(element.hash)
            if open_ and (element.holds_article or element.tag in ("article", "main") and not element.furniture):
                open_[-1].holds_article = True

    def close_nearest(kinds: set[str], within: set[str]) -> None:
        if not any(opened[kind] for kind in kinds):
            return None
        for depth, element in enumerate(reversed(open_), 1):
            if element.tag in kinds:
                return close(depth)
            if element.tag in within:
                return None
        return None

    at = 0
    for start, end, token in tags(source):
        text(source[at:start])
        at = end
        if not token:
            continue
        tag = token[2].lower()
        if token[1]:
            if too_deep[tag]:
                too_deep[tag] -= 1
            else:
                close_nearest({tag}, set())
            continue
        if tag in ENDS_PARAGRAPH:
            close_nearest({"p"}, {"td", "th", "button", "article", "div", "section"})
        if tag in IMPLIED_END:
            close_nearest(*IMPLIED_END[tag])
        if tag not in INLINE:
            page.pieces.append(" ")
        if tag not in VOID and len(open_) >= MAX_DEPTH:
            too_deep[tag] += 1
        elif tag not in VOID:
            element = Element(tag, *named_furniture(tag, token[3]), len(page.pieces))
            open_.append(element)
            opened[tag] += 1
            page.elements.append(element)
    text(source[at:])
    close(len(open_))
    return page


def furniture_mask(page: Page) -> bytearray:
    """Per piece, whether it lies in an element that its own markup calls furniture."""
    dropped = bytearray(len(page.pieces) + 1)
    for element in page.elements:
        if element.furniture or element.wrapper and not element.holds_article:
            dropped[element.start:element.end] = b"\1" * (element.end - element.start)
    return dropped


def content_mask(page: Page, template: frozenset[int] = frozenset()) -> bytearray:
    """Per piece, whether it is article text."""
    size = len(page.pieces)
    dropped, inside = furniture_mask(page), bytearray(size + 1)
    for tag in ("article", "main"):
        for element in page.elements:
            if element.tag == tag and not dropped[element.start]:
                inside[element.start:element.end] = b"\1" * (element.end - element.start)
        if any(inside):
            break
    else:  # without an article, a header is the site's, not an article's
        for element in page.elements:
            if element.tag == "header":
                dropped[element.start:element.end] = b"\1" * (element.end - element.start)
    for element in page.elements:
        if element.hash in template and may_be_template(element):
            dropped[element.start:element.end] = b"\1" * (element.end - element.start)
    chosen = inside if any(inside) else b"\1" * size
    return bytearray(a and not b for a, b in zip(chosen, dropped))


def may_be_template(element: Element) -> bool:
    """Whether recurrence may delete an element: a block with text, not around or at an article, and not prose by itself."""
    return (element.hash != 0 and not element.holds_article and element.tag not in ("html", "body", "article", "main")
            and element.tag not in PROSE | INLINE)


def main_text(source: str, template: frozenset[int] = frozenset()) -> str:
    """The article's text, white space collapsed, without furniture and the host's template subtrees."""
    page = parse(source)
    mask = content_mask(page, template)
    return " ".join("".join(piece for piece, kept in zip(page.pieces, mask) if kept).split())


def subtrees(source: str) -> list[tuple[int, int, bool]]:
    """(hash, article, kept) of all subtrees that could belong to a template, whatever their markup says.

    ``article`` is a hash of the article's paragraphs outside the subtree, so that
    copies of an article differing in small things around it count as one.  Without
    such paragraphs it is one of the other text, or 0 if the subtree holds most of
    the text and so is the article itself.  ``kept`` tells that the markup alone
    leaves text of the subtree in the article.
    """
    page = parse(source)
    mask = content_mask(page)
    prose = bytearray(len(mask))
    for element in page.elements:
        if element.tag in PROSE:
            prose[element.start:element.end] = b"\1" * (element.end - element.start)
    sums = [(0, 0, 0)]
    for piece, kept, in_prose in zip(page.pieces, mask, prose):
        in_paragraphs, in_text, size = sums[-1]
        if kept and (plain := piece.strip()):
            digest = xxhash.xxh64_intdigest(plain)
            in_paragraphs, in_text, size = in_paragraphs + digest * in_prose, in_text + digest, size + len(plain)
        sums.append((in_paragraphs, in_text, size))
    found = set()
    for element in filter(may_be_template, page.elements):
        within = [last - first for first, last in zip(sums[element.start], sums[element.end])]
        in_paragraphs, in_text, size = (total - part for total, part in zip(sums[-1], within))
        article = in_paragraphs or (in_text if size >= within[2] else 0)
        found.add((element.hash, article % (1 << 63), within[2] > 0))
    return sorted(found)


SUBTREES = pa.list_(pa.struct([("part", pa.int64()), ("article", pa.int64()), ("kept", pa.bool_())]))


def page_subtrees(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, page, part, article, kept): the ``subtrees`` of every page with a host; ``page`` is a hash of its source."""

    @F.arrow_udf("array<struct<part: bigint, article: bigint, kept: boolean>>")
    def found(column: pa.Array) -> pa.Array:
        return pa.array([subtrees(source.as_py()) for source in column], SUBTREES)

    parsed = (pages.filter(F.col(html_col).isNotNull())
              .select(host_of(F.col(url_col)).alias("host"), F.xxhash64(html_col).alias("page"), F.col(html_col).alias("_html"))
              .filter("host <> ''"))
    return parsed.select("host", "page", F.explode(found("_html")).alias("found")).select("host", "page", "found.*")


def recurring(found: DataFrame, min_pages: int) -> DataFrame:
    """(host, part): subtrees found beside at least ``min_pages`` different articles of a host."""
    return (found.select("host", "part", "article").distinct().groupBy("host", "part").agg(F.count("*").alias("pages"))
            .filter(F.col("pages") >= min_pages).select("host", "part"))


def host_templates(pages: DataFrame, min_pages: int = 3, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, part): hashes of the subtrees that make up each host's template.

    The number of pages it takes does not grow with the host, so a block of one
    section or language of a large host counts too.
    """
    return recurring(page_subtrees(pages, url_col, html_col), min_pages)


def page_templates(pages: DataFrame, min_pages: int = 3, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, page, template): for each page whose markup leaves template subtrees in the article, their hashes."""
    found = page_subtrees(pages, url_col, html_col).checkpoint()
    template = broadcast_if_bounded(joinable(recurring(found, min_pages).checkpoint()))
    return (found.filter("kept").join(template, ["host", "part"])
            .groupBy("host", "page").agg(F.collect_set("part").alias("template")))


def extract_text(pages: DataFrame, min_pages: int = 3, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """One row per input row: id, url, ``text`` (empty for null html or no article) and ``n_chars``.

    Repeated rows are extracted one by one; other columns are ignored, whatever
    their names.  Pages without a host have no template.
    """

    @F.arrow_udf("string")
    def text(sources: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py() or "", frozenset(template.as_py() or ()))
                         for source, template in zip(sources, templates, strict=True)], pa.string())

    templates = joinable(page_templates(pages, min_pages, url_col, html_col).checkpoint())
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"), host_of(F.col(url_col)).alias("host"),
                        F.xxhash64(html_col).alias("page"))
    found = (rows.join(broadcast_if_bounded(templates, max_rows=10_000), ["host", "page"], "left")
             .select(id_col, url_col, text("_html", "template").alias("text")))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
