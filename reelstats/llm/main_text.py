"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>?", re.S
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = set("a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSHOWN = set("script style title noscript template iframe object svg textarea select".split())
BESIDE = set("nav footer aside form menu dialog button head".split())
# Elements that end when one of their kind begins.
SIBLINGS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
BESIDE_NAME = re.compile(
    r"(?:^|[-_])(?:ads?|advert\w*|sidebar|menu|nav\w*|breadcrumbs?|comments?|repl(?:y|ies)|responses|cookies?|consent|gdpr|notice|alert|banner|popup|modal"
    r"|promo\w*|newsletter|subscribe|sponsor\w*|related|share|social|complementary|contentinfo)(?:$|[-_])|^(?:header|footer|disqus)", re.I
)
# Headings of lists whose links belong to the text.
SOURCES = re.compile(r"referenc|sources?\b|bibliogra|literatur|further reading|footnotes|quellen|einzelnachweis|référenc|fuentes", re.I)
CONTENT = {"article", "main"}
WHOLE = CONTENT | {"html", "body"}
LISTS = set("ul ol dl table".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
HEADS = {"title", "heading"}
TEXTS = set("p pre blockquote address figcaption summary li dt dd td th caption".split())
BOXES = WHOLE | set("div section header figure details center".split())
BESIDE_MARK = "~"  # begins the path entry of an element whose names speak of a menu, notice or the like
MOST_DEPTH = 100  # of nested containers that are told apart
LEAST_SHARE = 0.1  # of the best ratio
DOWN, UP, OUT = 0.5, 0.5, 1 / 16  # what a ratio counts for a container inside, one beside it in an article, and elsewhere
BARE = 1 / 16  # what others' ratios count for text that stands in no paragraph, cell or heading
LEAST_TEXT = 0.1  # of a page's text, that is believed to be all of its article
LINK_SHARE = 0.8  # of a list's text, above which it is a list of links
SEPARATORS = " \t\r\n|/,>-·•›»"

Path = tuple[str, ...]


class Node(NamedTuple):
    """A piece of text with its block, its innermost list or container, and the tag path to it."""

    block: int
    part: int
    path: Path  # containers, those with names by their names
    kind: str  # title, heading, text or bare
    linked: bool
    listed: bool
    text: str


class Level(NamedTuple):
    """An open element, with what its text takes from it and from those around it."""

    name: str
    part: int
    path: Path
    kind: str
    linked: bool
    listed: bool


def _entry(tag: str, attributes: str) -> str:
    """A container in a tag path: parts beside the text are marked; digits in names don't count."""
    if tag in WHOLE or tag in HEADINGS or not attributes:
        return tag
    names = [w for m in NAMES.findall(attributes) for w in "".join(m).split()]
    return BESIDE_MARK * any(BESIDE_NAME.search(n) for n in names) + " ".join([tag, *(re.sub(r"\d+", "", n) for n in names)])


def _open(around: Level, name: str, attributes: str, at: int) -> Level:
    entry = _entry(name, attributes)
    box = name in BOXES or entry[0] == BESIDE_MARK
    path = (*around.path, entry) if box and len(around.path) < MOST_DEPTH else around.path
    kind = "text" if name in TEXTS and around.kind not in HEADS else "bare" if name in BOXES else around.kind
    kind = "title" if name == "h1" else "heading" if name in HEADINGS else kind
    return Level(name, at if box or name in LISTS else around.part, path, kind, around.linked or name == "a", around.listed or name in LISTS)


def text_nodes(page: str) -> Iterator[Node]:
    """The text outside menus, footers and the like, in page order."""
    stack = [Level("", 0, (), "bare", False, False)]
    hidden, block, at = 0, 0, 0  # hidden: length of the stack at the outermost element left out

    def drop(to: int) -> None:
        nonlocal hidden
        del stack[to:]
        hidden = 0 if hidden > to else hidden

    while True:
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and not hidden:
            yield Node(block, *stack[-1][1:], text)
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            if not hidden:
                yield Node(block, *stack[-1][1:], " ")
            continue
        block += name not in INLINE
        if tag[1]:
            place = next((i for i in range(len(stack) - 1, max(0, len(stack) - 1000), -1) if stack[i].name == name), 0)
            if place:
                drop(place)
            continue
        if name in UNSHOWN:
            end = re.compile(rf"</{re.escape(name)}\b[^<>]*+>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        ends = SIBLINGS.get(name, set()) | ({"p"} if name not in INLINE else set())
        for i in range(len(stack) - 1, max(0, len(stack) - 1000), -1) if ends else ():
            if stack[i].name in ends:
                drop(i)
            elif stack[i].name not in INLINE:
                break
        beside = not hidden and (name in BESIDE or name == "header" and not CONTENT.intersection(stack[-1].path))
        stack.append(_open(stack[-1], name, tag[3], at))
        if beside:
            hidden = len(stack)


def _article(nodes: list[Node]) -> list[Node]:
    """The nodes inside an article and outside parts named as menus, notices or replies, as far as they hold the text."""

    def narrowed(found: list[Node], size: Callable[[Node], int]) -> list[Node]:
        """The nodes of the least ``size`` up to which a tenth of the text lies."""
        lengths: dict[int, int] = defaultdict(int)
        for n in found:
            lengths[size(n)] += 0 if n.linked else len(n.text)
        total, so_far = sum(lengths.values()), 0
        for least in sorted(lengths):
            so_far += lengths[least]
            if so_far >= LEAST_TEXT * total:
                return [n for n in found if size(n) <= least]
        return found

    inside = narrowed(nodes, lambda n: 0 if CONTENT.intersection(n.path) else 1)
    return narrowed(inside, lambda n: sum(e[0] == BESIDE_MARK for e in n.path))


def _link_lists(nodes: list[Node]) -> set[int]:
    """Parts that hold little besides links, but for lists of sources. Linked headings count as text, except in lists."""
    linked, total, sources, heading = defaultdict(int), defaultdict(int), set(), ""
    for n in nodes:
        if n.kind in HEADS and not n.listed:
            heading = n.text
        elif not n.listed:
            heading = ""
        elif SOURCES.search(heading):
            sources.add(n.part)
        size = len(n.text.strip(SEPARATORS))
        total[n.part] += size
        if n.linked and (n.listed or n.kind not in HEADS):
            linked[n.part] += size
    return {p for p, n in linked.items() if n > LINK_SHARE * total[p]} - sources


def smoothed(ratio: dict[Path, float]) -> dict[Path, float]:
    """For every container path, the best of its own ratio and of what the ratios of paths near it count there."""
    spread: dict[Path, float] = defaultdict(float)
    for path, r in ratio.items():
        spread[path] = max(spread[path], r)
        while path and path[:-1] not in spread:
            path = path[:-1]
            spread[path] = 0.0
    order = sorted(spread, key=len)
    for path in reversed(order):
        if path:
            spread[path[:-1]] = max(spread[path[:-1]], spread[path] * (UP if CONTENT.intersection(path[:-1]) else OUT))
    for path in order:
        if path:
            spread[path] = max(spread[path], spread[path[:-1]] * DOWN)
    return spread


def content_nodes(nodes: list[Node]) -> set[tuple[int, Path, str]]:
    """(part, path, kind) of the page's content.

    Length and punctuation a block are taken for each tag path and multiplied;
    links and headings count for nothing. Ratios are smoothed along the tree
    of containers, so that a short part inside a long text shares its ratio.
    Paths with a tenth of the best ratio hold the content, without lists of
    links.
    """
    inside = _article(nodes)
    length, marks, blocks = defaultdict(int), defaultdict(int), defaultdict(set)
    for n in inside:
        if n.kind not in HEADS:
            blocks[n.path, n.kind].add(n.block)
            if not n.linked:
                length[n.path, n.kind] += len(n.text)
                marks[n.path, n.kind] += sum(map(n.text.count, ".,;:!?"))
    own = {place: length[place] / len(b) * (1 + marks[place] / len(b)) for place, b in blocks.items()}
    ratio: dict[Path, float] = defaultdict(float)
    for (path, _), r in own.items():
        ratio[path] = max(ratio[path], r)
    near, least = smoothed(ratio), LEAST_SHARE * max(ratio.values(), default=0)
    wanted = {(n.path, n.kind) for n in inside if max(own.get((n.path, n.kind), 0), near[n.path] * (BARE if n.kind == "bare" else 1)) >= least}
    links = _link_lists(nodes)
    found = {(n.part, n.path, n.kind) for n in inside if (n.path, n.kind) in wanted and n.part not in links}
    if not any(kind in HEADS for _, _, kind in found):  # a title above its text
        found |= {(n.part, n.path, n.kind) for n in nodes if n.kind == "title" and not any(e[0] == BESIDE_MARK for e in n.path)}
    return found


def main_text(page: str) -> str:
    """Text blocks of the page's content in page order, two line feeds between them."""
    nodes = list(text_nodes(page))
    wanted = content_nodes([n for n in nodes if n.text.strip()])
    blocks: dict[int, list[str]] = defaultdict(list)
    for n in nodes:
        if (n.part, n.path, n.kind) in wanted or n.text.isspace():
            blocks[n.block].append(n.text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html, ...).

    A null or empty page, and one without content, has an empty text.
    Repeated rows are read one by one; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                texts = pa.array([main_text(x or "") for x in rows.column("html").to_pylist()], pa.string())
                yield pa.record_batch({
                    "page_id": rows.column("page_id"), "url": rows.column("url"),
                    "text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64()),
                })

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
