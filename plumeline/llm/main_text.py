"""The main text of web pages by tag-path ratios.

All text of one root-to-leaf tag path is judged together, so a short paragraph counts as much as the long ones
beside it. Per path, the text length and the punctuation per node are smoothed over neighbouring blocks, fused, and
compared with the page's best path. Elements that by name or class are no article text (menus, notices, adverts,
comments) weigh nothing. A class can also describe a wrapper around the article ("has-sidebar"), so an element that
holds an article element, or most of the text of a page without one elsewhere, only weighs less for it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Elements whose text is never part of an article.
NO_TEXT = frozenset("script style noscript template svg math head title nav header footer aside form button select textarea iframe object dialog menu".split())
#: Words of class, id and role values that mark such elements; longer words count if they begin with one of five letters or more.
NO_TEXT_WORDS = frozenset(
    "ad ads advert sponsor sponsored promo sidebar widget menu nav navbar navigation breadcrumb footer masthead comment disqus respond "
    "reply cookie consent notice banner popup modal newsletter subscribe share sharing social related recommended login signup toolbar pagination".split()
)
PAGE_PARTS = frozenset(("html", "body", "article", "main"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements whose end tag may be left out, and what ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
KEPT_SHARE = 0.08
#: What text weighs for each such element around it that may be a wrapper; less than the share that is kept.
WRAPPED_WEIGHT = 0.05
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
_WORD = re.compile(r"[a-z]+")


def _no_text(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag in NO_TEXT or tag not in PAGE_PARTS and "hidden" in dict(attrs)


def _named_no_text(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in PAGE_PARTS:
        return False
    values = dict(attrs)
    words = _WORD.findall(" ".join(values.get(k) or "" for k in ("class", "id", "role")).lower())
    return any(w in NO_TEXT_WORDS or any(len(x) >= 5 and w.startswith(x) for x in NO_TEXT_WORDS) for w in words)


@dataclass
class _Doubtful:
    """An element whose class, id or role speaks against an article."""

    parent: int  # the next such element around it, -1 for none
    depth: int
    holds_article: bool = False
    held: int = 0  # characters of text in it


class _Blocks(HTMLParser):
    """Collects a page's text blocks as (tag path, text, characters in links, innermost doubtful element or -1).

    Tag paths are numbered: ``paths`` gives each pair of a path and the tag below it its number, and ``headings`` holds
    those that end in a heading. ``plain_article`` says whether an article or main element stands in no doubtful element.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, silent, path, innermost doubtful element
        self.n_open: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.headings: set[int] = set()
        self.doubtful: list[_Doubtful] = []
        self.plain_article = False
        self.silent = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[int, str, int, int]] = []

    def _inside(self) -> tuple[int, int]:
        return self.open[-1][2:] if self.open else (-1, -1)

    def _finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path, doubtful = self._inside()
            self.blocks.append((path, text, self.linked, doubtful))
        self.parts, self.linked = [], 0

    def _pop(self, to: int) -> None:
        for tag, silent, *_ in self.open[to:]:
            self.silent -= silent
            self.n_open[tag] -= 1
        del self.open[to:]

    def _close(self, tag: str, within: tuple[str, ...]) -> None:
        if self.n_open[tag]:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    self._finish()
                    return self._pop(k)
                if self.open[k][0] in within:
                    return None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments up to the next ``>`` or the end."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag != "br":
            self._finish()
            self._close("p", ("table", "td", "th", "button", "object"))
            for name, ends in ENDED_BY.items():
                if tag in ends:
                    self._close(name, ("ul", "ol", "dl", "table", "select"))
        if tag not in VOID:
            silent = _no_text(tag, attrs)
            path, around = self._inside()
            if tag not in INLINE:
                path = self.paths.setdefault((path, tag), len(self.paths))
                if tag in HEADINGS:
                    self.headings.add(path)
                if not silent and _named_no_text(tag, attrs):
                    self.doubtful.append(_Doubtful(around, self.doubtful[around].depth + 1 if around >= 0 else 1))
                    around = len(self.doubtful) - 1
            if tag in ("article", "main"):
                if around >= 0:
                    self.doubtful[around].holds_article = True
                else:
                    self.plain_article = True
            self.open.append((tag, silent, path, around))
            self.n_open[tag] += 1
            self.silent += silent

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    if tag not in INLINE:
                        self._finish()
                    return self._pop(k)
                if tag in INLINE and self.open[k][0] not in INLINE:
                    return None

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.n_open["a"] and not self.n_open["article"]:  # an article's own links are its text
                self.linked += len(data)


def _weighed_blocks(page: _Blocks) -> list[tuple[tuple[int, int], str, int]]:
    """The page's blocks as ((tag path, wrappers around it), text, characters in links), without doubtful elements
    that hold neither an article nor most of the text."""
    for _, text, _, around in page.blocks:
        if around >= 0:
            page.doubtful[around].held += len(text)
    for element in reversed(page.doubtful):
        if element.parent >= 0:
            page.doubtful[element.parent].held += element.held
            page.doubtful[element.parent].holds_article |= element.holds_article
    most, wrapper = sum(len(text) for _, text, _, _ in page.blocks) / 2, [True]  # the last one stands for none
    for element in page.doubtful:
        fine = element.holds_article or element.held > most and not page.plain_article
        wrapper.insert(len(wrapper) - 1, fine and wrapper[element.parent])
    depth = [element.depth for element in page.doubtful] + [0]
    return [((path, depth[around]), text, linked) for path, text, linked, around in page.blocks if wrapper[around]]


def main_text(html: str) -> str:
    """The article's blocks in page order, one line each; empty if the page has none."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page._finish()
    blocks = _weighed_blocks(page)
    sums: dict[tuple[int, int], list[float]] = {}
    for path, text, linked in blocks:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += 1
        s[1] += max(0, len(text) - 2 * linked)
        s[2] += len(_PUNCTUATION.findall(text)) if 2 * linked < len(text) else 0
    ratio = [(sums[p][1] / sums[p][0]) * (1 + sums[p][2] / sums[p][0]) for p, _, _ in blocks]
    for i in range(len(blocks) - 2, -1, -1):  # a heading is judged with the text it stands over
        if blocks[i][0][0] in page.headings and ratio[i]:
            ratio[i] = max(ratio[i], ratio[i + 1])
    smooth = [(ratio[max(0, i - 1)] + 2 * r + ratio[min(len(ratio) - 1, i + 1)]) / 4 for i, r in enumerate(ratio)]
    fused: dict[tuple[int, int], float] = {}
    for (path, _, _), r, s in zip(blocks, ratio, smooth):
        fused[path] = max(fused.get(path, 0), (r + s) / 2 if r else 0)
    weight = {path: f * WRAPPED_WEIGHT ** path[1] for path, f in fused.items()}
    least = KEPT_SHARE * max(weight.values(), default=0)
    kept = {path: f for path, f in fused.items() if f > 0 and weight[path] >= least}
    least = KEPT_SHARE * max(kept.values(), default=0)  # scraps outside a wrapper are scraps beside its article
    return "\n".join(text for path, text, _ in blocks if kept.get(path, -1) >= least)


def extracted_text(html: Column) -> Column:
    """The main text of an HTML column; null and pages without an article give an empty text."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p or "") for p in pages.to_pylist()], pa.string()), "string")(html)
