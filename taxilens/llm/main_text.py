"""The main text of web pages: the article without what surrounds it.

A page is cut into blocks, the text between two tags of block elements.  Two passes label them:

1. A block is dropped if it lies in an element that marks side matter by its name, role or
   class (a menu, footer, advert, form, comment and the like), or if it consists mostly of links.
   A block of some length in which stop words are frequent is kept, as running text is.
2. The rest, such as headings and short lines, take the label of the nearest decided block.
   The page's edges count as dropped, unless it holds no running text at all.

Where a page marks its article by an ``article`` or ``main`` element, blocks outside it are side
matter.  Inside, the element's edges count as kept, and side matter is no neighbour: a short
last paragraph stays though a list of links follows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from taxilens.llm.texts import slices

#: Frequent words of running text, by language.
STOP_WORDS = {
    "en": "a an and are as at be but by for from had has have he her his in is it not of on or she that the they this to was were which with you",
    "de": "als am auch auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nicht noch sich sie sind und von war wie zu",
    "es": "al como con de del el en es era esta fue ha la las lo los más no para pero por que se su sus también un una y",
    "fr": "au aux avec ce cette dans de des du elle en est et il la le les mais ne pas plus pour qui sa se son sur un une",
    "it": "al anche che con da del della di è gli ha i il in la le ma nel non per più si sono un una",
    "pt": "ao as com da das de do dos e em foi mais mas na não no o os para por que se um uma",
}
#: A block with at least so many words is running text if this share of them are stop words.
LEAST_WORDS, LEAST_STOP_SHARE = 10, 0.2
#: A block is a menu if more than this share of its characters are links.
MOST_LINKED = 0.5

_ATTRIBUTES = r"""(?:[^=>]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s>"'][^\s>]*+)?)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/](?![a-z])[^>]*(?:>|\Z)"
    rf"|<(script|style|title|textarea|iframe|noscript|noembed|noframes|template|svg|select|button)(?=[\s/>]){_ATTRIBUTES}"
    rf".*?(?:</\1(?=[\s/>]){_ATTRIBUTES}|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})",
    re.IGNORECASE | re.DOTALL,
)
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_SIDE_ELEMENTS = set("aside dialog footer form head menu nav search".split())
_SIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words of a class or id that mark side matter.
_SIDE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_NAMED = re.compile(r"""\b(class|id|role|style)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>"']+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/>]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORDS = re.compile(r"[^\W\d_]+").findall
_STOP_SETS = [frozenset(words.split()) for words in STOP_WORDS.values()]
#: An element that a new one of the same kind ends, and the elements that keep both apart.
_ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_APART = set("ul ol menu dl table".split())


def _is_side(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element holds side matter by its name or its attributes."""
    if tag in _SIDE_ELEMENTS or (tag == "header" or tag == "article") and tag == ("article" if inside_article else "header"):
        return True  # the header of a page, or an article within an article: a comment
    if "=" not in attributes and "hidden" not in attributes.lower() or tag in ("html", "body", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for kind, *values in _NAMED.findall(attributes):
        value = "".join(values)
        if kind.lower() == "role":
            if value.lower() in _SIDE_ROLES:
                return True
        elif kind.lower() != "style" and not _SIDE_NAMES.isdisjoint(map(str.lower, _NAME.findall(value))):
            return True
    return False


class _Block:
    """The text between two block tags, where it stands, and its label: kept, dropped or (None) open."""

    def __init__(self, text: str, linked: int, heading: bool, side: bool, article: int):
        self.text, self.heading, self.article = text, heading, article
        words = _WORDS(text.lower())
        share = max(sum(map(stop.__contains__, words)) for stop in _STOP_SETS) / max(len(words), 1)
        running = len(words) >= LEAST_WORDS and share >= LEAST_STOP_SHARE
        menu = linked > MOST_LINKED * len(text.replace(" ", ""))
        self.kept: bool | None = None
        self.inherited = False
        if side or menu and not (running and article):
            self.kept = False
        elif running:
            self.kept = True


def _blocks(html: str) -> list[_Block]:
    """The blocks of a page that hold text, in page order."""
    blocks: list[_Block] = []
    parts: list[str] = []
    #: Open block elements: name, whether side matter, the article that holds them, whether one does by that name.
    open_: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
    number_open: Counter[str] = Counter()
    articles = linked = at = 0
    in_link = False

    def read(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text := unescape(text))
            linked += in_link and len("".join(text.split()))

    def close_block() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            name, side, article, _ = open_[-1]
            blocks.append(_Block(text, linked, name[:1] == "h" and name[1:].isdigit(), side, article))
        parts.clear()
        linked = 0

    def end_element(names: set[str], apart: set[str]) -> None:
        """End the innermost open element of one of these names, and all within it."""
        for i in range(len(open_) - 1, 0, -1):
            if open_[i][0] in apart:
                return
            if open_[i][0] in names:
                number_open.subtract(name for name, *_ in open_[i:])
                del open_[i:]
                return

    for found in _MARKUP.finditer(html):
        read(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag in ("br", "img", "input"):
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        close_block()
        if found[2]:
            if number_open[tag]:
                end_element({tag}, set())
            continue
        if open_[-1][0] == "p":  # any block ends a paragraph
            end_element({"p"}, set())
        if any(number_open[name] for name in _ENDS.get(tag, ())):
            end_element(_ENDS[tag], _APART)
        if tag == "hr":
            continue
        _, side, article, in_article = open_[-1]
        side = side or _is_side(tag, found[4], in_article)
        if tag in ("article", "main") and not side and not article:
            articles += 1
            article = articles
        open_.append((tag, side, article, in_article or tag == "article"))
        number_open[tag] += 1
    read(html[at:])
    close_block()
    return blocks


def _label_open(blocks: list[_Block], edge: bool) -> None:
    """Give open blocks the label of the nearest decided one; at equal distance a heading takes the next one's."""
    before, label, distance = [], edge, 0
    for block in blocks:
        label, distance = (label, distance + 1) if block.kept is None else (block.kept, 0)
        before.append((distance, label))
    label, distance = edge, 0
    for block, (far, earlier) in zip(reversed(blocks), reversed(before)):
        if block.kept is not None:
            label, distance = block.kept, 0
            continue
        distance += 1
        block.inherited = label if distance < far or distance == far and block.heading else earlier


def page_text(html: str | None) -> str:
    """The main text of one page: kept blocks in page order, joined by line breaks."""
    blocks = _blocks(html or "")
    if any(block.article and block.kept is not False for block in blocks):
        blocks = [block for block in blocks if block.article]
    without_text = not any(block.kept for block in blocks)
    for article, inside in groupby(blocks, lambda block: block.article):
        _label_open([block for block in inside if not article or block.kept is not False], bool(article) or without_text)
    return "\n".join(block.text for block in blocks if (block.inherited if block.kept is None else block.kept))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per row of ``pages``: its key, its address and ``text``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by a line break.  A page without main text, an empty or a null one has an empty
    ``text``.  Pages may be cut off anywhere.  Repeated rows and null keys stay; other columns
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array(map(page_text, part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("url"), texts], ["key", "url", "text"])

    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[html].alias("html"))
    kinds = dict(rows.dtypes)
    out = rows.mapInArrow(run, f"key {kinds['key']}, url {kinds['url']}, text string")
    return out.withColumnsRenamed({"key": key, "url": url})
