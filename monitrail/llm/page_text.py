"""Main text of web pages, found by deducing each host's page template.

Pages of one host are filled from templates. A page's tokens are its containers, each named by its
place in the page, and the blocks of text in them. A token's occurrence vector tells how often each page
of the host has it. Tokens with the same vector form an equivalence class: they come and go together, as
the parts of one template do. A class of text is valid if it comes with a container of the same vector or
is nested in one, most of whose pages have it. The valid classes make up the template, and what is left
are the slots that each page fills with text of its own.

The article is the text in containers marked as an article, if they hold most of what is in the slots, and
the text of all slots otherwise. Template text that labels a slot, like the headings of a recipe, stays with
it. Menus, adverts, forms and other parts that are marked as such never count as text of a page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.session import materialize

CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "blockquote", "figure", "details"}
# Elements that are never part of an article.
LEFT_OUT = {
    "head", "title", "nav", "menu", "header", "footer", "aside", "form", "button", "select", "textarea", "label", "script", "style",
    "noscript", "template", "iframe", "object", "svg", "canvas", "dialog",
}
LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu", "form"}
# Words that mark such parts in a class name or id.
LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar", "navigation", "menu",
    "breadcrumb", "breadcrumbs", "sidebar", "aside", "widget", "header", "footer", "masthead", "notice", "notices", "cookie", "cookies",
    "consent", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search", "comment", "comments", "reply", "replies",
    "related", "share", "social", "disclaimer",
}
# Words that may stand beside them. With any other word, as in "no-sidebar" or "comments-open", the name says something else.
SIDE_WORDS = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "entry", "form", "global",
    "group", "icons", "inner", "items", "left", "links", "list", "main", "outer", "page", "panel", "post", "posts", "primary", "right", "secondary",
    "section", "site", "slot", "story", "thread", "top", "unit", "widgets", "wrap", "wrapper",
}
ARTICLE_NAMES = {"article", "main", "content", "post", "entry", "story"}
# The header of one of these is the article's own.
HEADED = {"article", "main", "section"}
HEADED_NAMES = {"article", "post", "entry", "story"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements inside a line of text; any other tag ends a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# The share of a page's own text that marked containers must hold to stand for the article.
ARTICLE_SHARE = 0.75
# A class of tokens is valid from this many pages on, and when nested from this share of its container's pages.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def _number(*parts: str) -> int:
    """A 64-bit hash."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _is_marked(place: str, names: set[str], only_tag: bool) -> bool:
    return any(not names.isdisjoint(part.split(".")[: 1 if only_tag else None]) for part in place.split("/"))


@lru_cache(maxsize=65536)
def names_side_part(name: str) -> bool:
    """Whether a class name or id marks a part that is not the article's: ``site-footer`` does, ``no-footer`` doesn't."""
    words = {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
    marks = words & LEFT_OUT_NAMES
    own_header = marks == {"header"} and not words.isdisjoint(HEADED_NAMES)
    return bool(marks) and words <= LEFT_OUT_NAMES | SIDE_WORDS and not own_header


class Block(NamedTuple):
    place: str
    text: str
    is_heading: bool

    def token(self) -> int:
        return _number(self.place, self.text)


class Page(HTMLParser):
    """The containers of a page and the text in them.

    ``blocks`` lists every block of text in page order; ``places`` counts the containers by place.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.places = Counter([""])
        self._open: list[tuple[str, str, bool]] = [("", "", False)]
        self._text: list[str] = []
        self._heading = False
        self.feed(html or "")
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(Block(self._open[-1][1], text, self._heading))
        self._text = []

    def _is_left_out(self, tag: str, given: dict[str, str | None], names: list[str]) -> bool:
        if tag == "header" and any(t in HEADED for t, _, _ in self._open):
            return False
        if tag in LEFT_OUT or given.get("role") in LEFT_OUT_ROLES:
            return True
        return tag not in ("html", "body", "main") and any(map(names_side_part, names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            self._heading = tag in HEADINGS
        if tag in VOID:
            return
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".split()
        left_out = self._is_left_out(tag, given, names)
        if left_out or tag in CONTAINERS:
            self._end_block()
            _, place, inside = self._open[-1]
            place = f"{place}/{'.'.join([tag, *re.findall('[a-z]+', ' '.join(names).lower())])}"
            if not (inside or left_out):
                self.places[place] += 1
            self._open.append((tag, place, inside or left_out))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
            self._heading = False
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                self._end_block()
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)

    def article(self, template: set[int]) -> list[str]:
        """The blocks of the article; ``template`` has the tokens of text that isn't the page's own."""
        own = [b.token() not in template for b in self.blocks] if template else []
        if not any(own):
            # A page that only repeats others has no text of its own to prefer.
            own = [True] * len(self.blocks)
        total = sum(len(b.text) for b, is_own in zip(self.blocks, own) if is_own)
        for names, only_tag in (({"article"}, True), ({"main"}, True), (ARTICLE_NAMES, False)):
            marked = [_is_marked(b.place, names, only_tag) for b in self.blocks]
            held = sum(len(b.text) for b, is_own, here in zip(self.blocks, own, marked) if is_own and here)
            if held and held >= ARTICLE_SHARE * total:
                stays = marked if only_tag else [here and with_slot for here, with_slot in zip(marked, self._with_labels(own))]
                return [b.text for b, stay in zip(self.blocks, stays) if stay]
        return [b.text for b, stay in zip(self.blocks, self._with_labels(own)) if stay]

    def _with_labels(self, own: list[bool]) -> list[bool]:
        """Which blocks are slots or label one: headings before a slot, and text between two slots of a container."""
        first: dict[str, int] = {}
        for i, block in enumerate(self.blocks):
            if own[i]:
                first.setdefault(block.place, i)
        stays = list(own)
        # Containers with a later slot: right inside them, or at any depth.
        inside, below = set(), set()
        for i in range(len(own) - 1, -1, -1):
            place = self.blocks[i].place
            if own[i]:
                inside.add(place)
                while place not in below:
                    below.add(place)
                    place = place.rpartition("/")[0]
            elif self.blocks[i].is_heading:
                stays[i] = place in below
            else:
                stays[i] = place in inside and first[place] < i
        return stays


def _host(url_col: str):
    return F.lower(F.coalesce(F.regexp_extract(url_col, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def template_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """For every host with such text, the tokens of text that belongs to its templates: ``host, template``.

    An occurrence vector is held as the number of pages that have the token and the XOR of a hash of
    each page with the token's count there, so it is summed up in parts and no task sees all pages of a host.
    Pages with equal html count once.
    """

    def tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            # Token 0 stands for the container itself.
            for host, number, html in zip(frame["host"], frame["page"], frame["html"]):
                page = Page(html)
                numbers = {place: _number(place) for place in page.places}
                rows += [(host, number, numbers[place], 0, times) for place, times in page.places.items()]
                texts = Counter((b.place, b.token()) for b in page.blocks)
                rows += [(host, number, numbers[place], token, times) for (place, token), times in texts.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "place", "token", "times"])

    read = pages.select(_host(url_col).alias("host"), F.xxhash64(html_col).alias("page"), F.col(html_col).alias("html"))
    found = read.mapInPandas(tokens, "host string, page long, place long, token long, times int").distinct()
    vector = F.struct(F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("hash")).alias("vector")
    vectors = materialize(
        found.groupBy("host", "place", "token").agg(vector).where(F.col("vector.pages") >= TEMPLATE_PAGES), "token-vectors"
    )
    containers = vectors.where("token = 0")
    framed = containers.select("host", "vector").distinct().withColumn("framed", F.lit(True))
    around = containers.select("host", "place", F.col("vector.pages").alias("around"))
    texts = vectors.where("token <> 0").join(framed, ["host", "vector"], "left").join(around, ["host", "place"])
    valid = texts.where(F.col("framed") | (F.col("vector.pages") >= TEMPLATE_SHARE * F.col("around")))
    return valid.groupBy("host").agg(F.collect_set("token").alias("template"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without the html, with ``text``: the article of each page.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line feeds in page order. Null and empty pages give an empty text; pages without a
    host are taken as one host. Other columns may have any name; one named ``text`` is replaced.
    """
    templates = materialize(template_texts(pages, url_col, html_col), "page-templates")
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    packed = pages.select(F.struct(*kept).alias("page"), F.col(html_col).alias("html"), _host(url_col).alias("host"))

    def text(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        found = ("\n".join(Page(h).article(set(t) if t is not None else set())) for h, t in zip(htmls, templates))
        return pd.Series(list(found), dtype=object)

    found = packed.join(templates, "host", "left").select("page", F.pandas_udf(text, "string")("html", "template").alias("text"))
    return found.select("page.*", "text")
