"""The main text of web pages, found by what a host's pages have in common.

Every page names the container that holds most of its prose, as a path of tags
and classes with numbers taken out. The pages of a host vote on these paths, and
the text is then taken from the most voted path that covers the page's own
container, since a host may have several templates.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import settle
from stratus.llm.url_trust import host_of

#: Elements that never hold article text.
DROPPED = frozenset("head nav header footer aside form button select script style noscript template iframe object svg math dialog menu".split())
#: Words of a class, id or role that tell the same wherever they stand in it.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner comments disqus sidebar nav navbar navigation breadcrumb "
    "breadcrumbs footer masthead cookie cookies newsletter signup popup modal complementary contentinfo".split())
#: Words that are topics of articles too: they only count in names made of nothing but such words and names of parts.
TOPIC_WORDS = frozenset("advertising promotion comment replies header menu consent notice notices subscribe share sharing social "
                        "related recommended search".split())
PART_WORDS = frozenset("area articles bar block bottom box buttons container content form icons inner item items left links list main page "
                       "posts right section site stories top widget wrap wrapper".split())
#: Boxes of links or fields, which a paragraph is not, whatever its class.
BOX_WORDS = frozenset("header menu share sharing social related recommended search".split())
#: Classes that tell how a page is laid out, not what the element is: ``no-sidebar``, ``has-header``.
_LAYOUT = re.compile(r"(?<!\S)(?:no|has|with|without)[-_]\S+", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Most voted paths kept for each host; pages that none of them fits go by their own container.
HOST_PATHS = 10
#: Share of a whole page's text that a container has to hold to stand for the page.
NEARLY_ALL = 0.9
#: Elements that can be a page's main container, with how much more than its prose each counts.
CONTAINERS = {"article": 2.0, "main": 1.5, "section": 1.0, "div": 1.0, "td": 1.0, "body": 1.0}
#: Elements within a line; all others start a new block.
INLINE = frozenset("a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i iframe img input ins kbd label map mark "
                   "math meter noscript object output picture progress q rp rt ruby s samp script select small source span strike strong "
                   "style sub sup svg template time tt u var video wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the listed kinds, up to the nearest element of the named group; others end a paragraph.
ENDS = {"li": (("li",), "scope"), "dt": (("dt", "dd"), "scope"), "dd": (("dt", "dd"), "scope"), "option": (("option",), "scope"),
        "tr": (("tr",), "table"), "td": (("td", "th"), "tr"), "th": (("td", "th"), "tr")}
SCOPES = frozenset("ul ol dl table div article section main body td th blockquote".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?]|<(/?)([a-zA-Z][^\s/>]*+)", re.S)
_ATTRIBUTES = re.compile(r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>""")
_RAW = {t: re.compile(rf"</{t}(?![^\s/>])", re.I) for t in ("script", "style", "noscript", "template", "iframe", "textarea", "title")}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass(slots=True, eq=False)
class Element:
    """An open element: its tag, its step of the generalised path, and whether its text is dropped, linked or chosen."""

    tag: str
    step: str
    dropped: bool
    linked: bool
    chosen: bool
    wanted: dict | None  # what chosen paths still need below this element
    parent: Element | None
    prose: int = 0
    own_prose: bool = False

    @property
    def path(self) -> str:
        steps, element = [], self
        while element is not None:
            steps.append(element.step)
            element = element.parent
        return "/".join(reversed(steps))


def _is_boilerplate(tag: str, names: Iterable[str]) -> bool:
    """Whether the names in an element's class, id and role mark it as a menu, an advert or the like."""
    for name in names:
        words = set(re.findall("[a-z]+", name.lower()))
        if not words.isdisjoint(DROPPED_WORDS):
            return True
        topics = words & TOPIC_WORDS
        if topics and words <= TOPIC_WORDS | PART_WORDS and not (tag == "p" and topics <= BOX_WORDS):
            return True
    return False


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if "=" in attributes else {}
    dropped = parent.dropped or tag in DROPPED or (
        bool(names) and tag not in ("article", "main", "body", "html") and tag not in HEADINGS
        and _is_boilerplate(tag, _LAYOUT.sub("", " ".join(names.values())).split()))
    kind = re.sub(r"\d+", "", names.get("class", "").split()[0]) if names.get("class", "").strip() else ""
    step = f"{tag}.{kind}" if kind else tag
    wanted = parent.wanted.get(step) if parent.wanted else None
    return Element(tag, step, dropped, parent.linked or tag == "a", parent.chosen or wanted is not None and None in wanted, wanted, parent)


@lru_cache(1000)
def _groups(tag: str) -> tuple[str, ...]:
    return (tag, *(["block"] if tag not in INLINE else []), *(["scope"] if tag in SCOPES else []))


class OpenElements:
    """The open elements of a page, with the places of each tag and group, so that none is searched for."""

    def __init__(self, root: Element) -> None:
        self.stack: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(lambda: [-1])
        self.push(root)

    def push(self, element: Element) -> None:
        for group in _groups(element.tag):
            self.places[group].append(len(self.stack))
        self.stack.append(element)

    def _cut(self, place: int) -> None:
        while len(self.stack) > place:
            for group in _groups(self.stack.pop().tag):
                self.places[group].pop()

    def end(self, tag: str) -> None:
        """An end tag closes the nearest such element, but no block from within a line, and no article from a part of it."""
        place = self.places[tag][-1]
        if tag in INLINE:
            barrier = self.places["block"][-1]
        else:
            barrier = -1 if tag in ("html", "body", "article") else max(self.places["article"][-1], self.places["body"][-1])
        if place > max(barrier, 0):
            self._cut(place)

    def make_room(self, tag: str) -> None:
        """Close what a new block ends: an open paragraph, or the item, row or cell before it."""
        kinds, group = ENDS.get(tag, (("p",), "scope"))
        place = max(self.places[kind][-1] for kind in kinds)
        if place > max(self.places[group][-1] if group not in kinds else -1, 0):
            self._cut(place)


def _walk(page: str, paths: Iterable[str | None] = (), opened: list[Element] | None = None) -> Iterator[tuple[Element, str | None]]:
    """(element, text inside it) in page order; text is None where a new block begins.

    Text under any of ``paths`` is in chosen elements. ``opened`` gets all elements, outer ones first.
    """
    wanted: dict = {}
    for path in paths:
        if path is not None:
            node = wanted
            for step in path.split("/")[1:]:
                node = node.setdefault(step, {})
            node[None] = {}
    # A fragment without tags counts as a body.
    root = Element("body", "", False, False, None in wanted, wanted, None)
    opened = [] if opened is None else opened
    opened.append(root)
    at, last, open_ = 0, page.rfind(">"), OpenElements(root)
    while at < len(page):
        m = _TAG.search(page, at)
        if m and m.start() > last and not m[0].startswith("<!--"):
            m = None  # no tag ends after this, so the rest is text
        if text := page[at : m.start() if m else len(page)]:
            yield open_.stack[-1], html.unescape(text)
        if not m:
            return
        at = m.end()
        if not m[2]:
            if not m[0].startswith("<!--"):
                at = page.index(">", at) + 1
            continue
        # Where a quote is never closed, the tag ends at the next bracket.
        end = _ATTRIBUTES.match(page, at)
        start, at = at, end.end() if end else page.find(">", at) + 1
        tag = m[2].lower()
        if tag not in INLINE:
            yield open_.stack[-1], None
        if m[1]:
            open_.end(tag)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            open_.make_room(tag)
        if tag in _RAW:
            closing = _RAW[tag].search(page, at)
            at = page.find(">", closing.end()) + 1 if closing else 0
            if not at:
                return
            continue
        element = _opened(tag, page[start : at - 1], open_.stack[-1])
        opened.append(element)
        open_.push(element)


def best_path(page: str | None) -> str | None:
    """Path of the container that holds most of the page's prose; of nested ones that hold the same, the inner one.

    The body holds all that surrounds an article too. Unless prose stands in it
    outside any container, one that has nearly all of its prose is preferred.
    """
    opened: list[Element] = []
    for element, text in _walk(page or "", opened=opened):
        if text and not element.dropped and not element.linked and (size := len(text.strip())):
            element.prose += size
            element.own_prose = True
    best, most = None, 0.0
    for element in reversed(opened):  # inner elements come first
        if element.parent is not None:
            element.parent.prose += element.prose
            element.parent.own_prose |= element.own_prose and element.tag not in CONTAINERS
        if element.tag in CONTAINERS:
            whole = element.tag != "body" or element.own_prose
            score = element.prose * CONTAINERS[element.tag] * (1 if whole else NEARLY_ALL)
            if score > most:
                best, most = element, score
    return best.path if best else None


def text_at(page: str | None, *paths: str | None) -> str:
    """All text under any of ``paths`` without menus, adverts and the like: blocks in page order with one space between."""
    pieces = [" " if text is None else text for element, text in _walk(page or "", paths) if element.chosen and not element.dropped]
    return " ".join("".join(pieces).split())


def main_text(page: str | None, *host_paths: str | None) -> str:
    """Text at the first of the host's paths that covers the page's own best container, or has all of its text.

    Where the page's own container is the whole body, nearly all of its text is
    enough. If no path of the host fits, the own container's text is taken.
    """
    own = best_path(page)
    if own is None:
        return ""
    whole = None
    for path in host_paths:
        if path is not None and (own == path or own.startswith(path + "/")):
            return text_at(page, path)
        if path is not None and path.startswith(own + "/"):
            whole = text_at(page, own) if whole is None else whole
            share = NEARLY_ALL if own.rpartition("/")[2].partition(".")[0] in ("", "body") else 1
            if len(text := text_at(page, path)) >= share * len(whole):
                return text
    return text_at(page, own)


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): the container paths that most pages of a host vote for, in falling order of votes and path."""

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([best_path(p.as_py()) for p in batch.column(1)], pa.string())], ["host", "path"])

    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(vote, "host string, path string")
    counted = votes.where("path is not null and host != ''").groupBy("host", "path").agg(F.count("*").alias("votes"))
    order = Window.partitionBy("host").orderBy(F.desc("votes"), F.desc("path"))
    first = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= HOST_PATHS)
    ranked = F.sort_array(F.collect_list(F.struct("place", "path")))
    return first.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Null and empty pages give an empty text. Pages without a host
    have nothing in common and go by their own container. Repeated pages vote and are returned each; other columns are
    ignored.
    """
    paths = settle(host_paths(pages), "host-paths")
    located = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), *(paths.as_py() or ())) for p, paths in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = located.select(F.col("page_id").cast("bigint"), "url", "html", "paths").mapInArrow(extract, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
