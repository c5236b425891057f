"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A classifier prices both labels of every
block (content or boilerplate) from its elements, their names and its links;
the prices are the capacities to the two terminals of a graph.  Blocks next to
each other and blocks with the same enclosing element are joined by edges, so
giving them different labels costs something too.  The minimum cut is the
cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.llm.storage import table

#: Elements that end a block of text where they start and end.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search
section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no page text.
SKIPPED = set("button canvas iframe head math noembed noframes noscript object script style svg template textarea "
              "title video audio".split())
#: Of these, the ones whose content isn't markup: it runs to their own end tag.
RAW = set("iframe noembed noframes script style textarea title".split())
#: A start tag of the first kind ends an open element of the second, as browsers do.
ENDS_P = BLOCKS - {"body", "html", "tbody", "td", "tfoot", "th", "thead", "tr", "caption", "option", "legend", "summary"}
ENDS_SAME = {"li", "dt", "dd", "option", "tr", "td", "th"}

#: Log-odds for content of what encloses a block.
ELEMENT_ODDS = {"article": 4.0, "main": 3.0, "nav": -9.0, "aside": -9.0, "footer": -9.0, "form": -9.0,
                "header": -5.0, "menu": -9.0, "dialog": -9.0, "select": -9.0, "search": -9.0, "address": -1.0}
#: Words in class, id and role that name boilerplate or content.
BOILERPLATE_NAMES = set("""ad ads adbox advert adverts advertisement advertising alert banner bar breadcrumb breadcrumbs
byline captcha comment comments commentlist consent contentinfo cookie cookies copyright disclaimer discussion disqus
footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notification pager
pagination popup promo promotion reader recommended related replies reply respond search share sharing sidebar signup
skip social sponsor sponsored subscribe subscription tags toolbar topbar widget""".split())
CONTENT_NAMES = set("article body content entry main post story text".split())
NAME_ODDS = {False: -9.0, True: 1.5}
#: Elements that hold a single piece of text.  Their names often say what it is about, as in "share-price".
PIECES = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre span td th".split())
#: Last words of a name that say nothing about the subject, as in "share-link".
PARTS = set("area block box button buttons count heading icon inner item items label line link links list message note "
            "section slot text title unit wrap wrapper".split())

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
_MARK = re.compile("[>\"']")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """An open element: ``odds`` include all that encloses it, ``block`` is the depth of the nearest block."""
    tag: str
    odds: float
    number: int
    block: int
    in_article: bool


@dataclass
class Block:
    text: str
    odds: float
    parent: int
    linked: int
    members: list[str] = field(default_factory=list)


def _names_boilerplate(tag: str, name: list[str]) -> bool:
    """Whether the words of one class, id or role name boilerplate."""
    about_it = tag not in PIECES or name[-1] in BOILERPLATE_NAMES or name[-1] in PARTS
    return about_it and not BOILERPLATE_NAMES.isdisjoint(name)


def _own_odds(tag: str, attributes: str, in_article: bool) -> float:
    odds = 0.0 if tag == "header" and in_article else ELEMENT_ODDS.get(tag, 0.0)     # an article's own headline
    if "=" in attributes and tag not in ("html", "body"):
        names = [[w.lower() for w in _WORD.findall(name)] for m in _NAMES.finditer(attributes) for name in m[1].split()]
        names = [name for name in names if name]
        if any(_names_boilerplate(tag, name) for name in names):
            odds += NAME_ODDS[False]
        elif any(not CONTENT_NAMES.isdisjoint(name) for name in names):
            odds += NAME_ODDS[True]
    if re.search(r"(?:^|\s)hidden(?:[\s=]|$)", attributes):
        odds += NAME_ODDS[False]
    return odds


def _tag_ends(source: str) -> tuple[list[int], list[int]]:
    """Positions of all > and quotes, and for each the > that ends a tag whose attributes reach it unquoted.

    It is -1 where a quote stays open.  One pass from the end finds them all, however many quotes are open.
    """
    marks = [m.start() for m in _MARK.finditer(source)]
    ends = [-1] * len(marks)
    plain = double = single = -1
    for k in range(len(marks) - 1, -1, -1):
        match source[marks[k]]:
            case ">":
                plain = marks[k]
            case '"':
                plain, double = double, plain
            case _:
                plain, single = single, plain
        ends[k] = plain
    return marks, ends


def page_blocks(source: str) -> list[Block]:
    """Blocks of text in page order, with the summed log-odds of all that encloses them."""
    blocks: list[Block] = []
    open_: list[Element] = [Element("", 0.0, 0, 0, False)]
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    marks, ends = _tag_ends(source)
    linked = links = skipped = count = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                inner = open_[-1]
                blocks.append(Block(text, inner.odds, open_[inner.block].number, linked))
            parts.clear()
        linked = 0

    def close(k: int) -> None:
        nonlocal links, skipped
        for e in open_[k:]:
            links -= e.tag == "a"
            skipped -= e.tag in SKIPPED
            still_open[e.tag] -= 1
        del open_[k:]

    while at < len(source):
        start = source.find("<", at)
        if start != at:
            piece = source[at:start if start >= 0 else len(source)]
            if not skipped:
                parts.append(piece)
                linked += len(piece) if links else 0
            if start < 0:
                break
        if source.startswith("<!--", start):
            end = source.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(source)
            continue
        found, end = _TAG.match(source, start), -1
        if found:
            k = bisect_left(marks, found.end())
            if k < len(marks):
                end = ends[k] if ends[k] >= 0 else source.find(">", found.end())     # -1: an unclosed quote
        if end < 0:
            if source[start + 1:start + 2] in ("!", "?", "/"):
                end = source.find(">", start)
                at = end + 1 if end >= 0 else len(source)
            else:                                     # a bare < is text
                if not skipped:
                    parts.append("<")
                at = start + 1
            continue
        at = end + 1
        tag, attributes = found[2].lower(), source[found.end():end]
        if found[1]:
            k = len(open_) - 1 if still_open[tag] else 0
            while k and open_[k].tag != tag:
                k -= 1
            if tag in BLOCKS:
                flush()
            if k:
                close(k)
            continue
        if tag in BLOCKS:
            flush()
            if tag in ENDS_P and open_[-1].tag != "":
                k = open_[-1].block
                if k and open_[k].tag == "p":
                    close(k)
            if tag in ENDS_SAME and open_[-1].tag == tag:
                close(len(open_) - 1)
        elif tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag == "body" and skipped:                 # a head that was never closed
            close(1)
        count += 1
        outer = open_[-1]
        open_.append(Element(tag, outer.odds + _own_odds(tag, attributes, outer.in_article), count,
                             len(open_) if tag in BLOCKS else outer.block, outer.in_article or tag == "article"))
        still_open[tag] += 1
        links += tag == "a"
        skipped += tag in SKIPPED
    flush()
    return blocks


def _regions(blocks: list[Block]) -> list[Block]:
    """Runs of neighbouring blocks that share their evidence, as one node each."""
    regions: list[Block] = []
    for b in blocks:
        mostly_links = 2 * b.linked > len(b.text)
        odds = b.odds - 3.0 * mostly_links + min(len(b.text), 200) / 200
        last = regions[-1] if regions else None
        if last and last.linked == mostly_links and last.text == f"{b.odds}":
            last.odds += odds
            last.members.append(b.text)
            last.parent = b.parent if last.parent == b.parent else last.parent
        else:
            regions.append(Block(f"{b.odds}", odds, b.parent, mostly_links, [b.text]))
    return regions


def minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source side of a minimum cut: all shortest paths are filled before distances are taken anew."""
    n = len(source)
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for k in range(n):
        both = min(source[k], sink[k])                # flows straight through
        for a, b, capacity in ((n, k, source[k] - both), (k, n + 1, sink[k] - both)):
            if capacity > 0:
                room[a][b] = capacity
                room[b].setdefault(a, 0.0)
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    while True:
        far = {n: 0}
        queue = deque([n])
        while queue:
            a = queue.popleft()
            for b, capacity in room[a].items():
                if capacity > 1e-9 and b not in far:
                    far[b] = far[a] + 1
                    queue.append(b)
        if n + 1 not in far:
            return [k in far for k in range(n)]
        ahead = {a: [b for b in room[a] if far.get(b) == far[a] + 1] for a in far}
        path = [n]
        while path:
            a = path[-1]
            if a == n + 1:
                steps = list(zip(path, path[1:]))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                full = next(k for k, (x, y) in enumerate(steps) if room[x][y] <= 1e-9)
                del path[full + 1:]
                continue
            while ahead[a] and room[a][ahead[a][-1]] <= 1e-9:
                ahead[a].pop()
            if ahead[a]:
                path.append(ahead[a][-1])
            else:
                path.pop()
                if path:
                    ahead[path[-1]].pop()


def main_text(source: str | None, near: float = 0.5, same_parent: float = 1.0) -> str:
    """Text of the blocks labelled content, one per line."""
    regions = _regions(page_blocks(source or ""))
    edges, last = [], {}
    for k, region in enumerate(regions):
        if k:
            edges.append((k - 1, k, near))
        if region.parent in last:
            edges.append((last[region.parent], k, same_parent))
        last[region.parent] = k
    content = minimum_cut([max(r.odds, 0.0) for r in regions], [max(-r.odds, 0.0) for r in regions], edges)
    return "\n".join(text for r, keep in zip(regions, content) if keep for text in r.members)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Columns: the id, the URL, ``text`` (character references decoded, white space inside a block
    folded to one space, blocks joined by line breaks in page order) and ``n_chars``.  Null and empty
    pages and pages without content give an empty text.  Broken markup is read as browsers read it.
    Repeated rows stay; other columns are not read.
    """
    rows = pages.select(id_col, url_col, F.col(html_col).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(t.as_py()) for t in batch[2]]
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [id_col, url_col, "text", "n_chars"])

    return rows.mapInArrow(extract, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the crawl."""
    return extract_text(table(spark, tables_dir, "pages"))
