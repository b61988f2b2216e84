"""The main text of web pages, by a wrapper induced from pages of the same host.

Each page is aligned with reference pages of its host by simple tree matching.
Aligned nodes that say the same are the host's template; what differs or has no
partner fills a slot. The slot with the most running text is the article, and
its blocks are the result. Running text is template only where two references
that are no copies of each other say the same, so a near copy of a page takes
nothing from it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html import unescape
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.llm.urls import host_of
from starforge.llm.words import slices

# A quote only matters where a value begins; a tag that nothing closes takes the rest. No part is read twice.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|))*+)(?:>|\Z)|"""
                   r"""<[!?/][^>]*+(?:>|\Z)""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is never article text.
UNREAD = frozenset("head script style nav footer aside form noscript template iframe svg button select textarea dialog "
                   "object canvas menu audio video".split())
RAW = frozenset("script style textarea title".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
# Elements that run on in a line; all others begin a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr td th".split())
# Elements of running text, which stay where only two pages say the same.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt pre blockquote tr figcaption caption".split())
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                            "pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
LISTS = frozenset("ul ol dl table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in classes, ids and roles that mark what surrounds an article. Names such
# as no-sidebar and has-banner describe the page around them instead.
LAYOUT = re.compile(r"(?:no|has|have|with|without|hide|show|is)[_-]", re.I)
AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|"
                    r"side-?bar|complementary|footer|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|"
                    r"signup|login|search|social|share|sharing|related|recommended|comments?|commentlist|replies|respond|disqus|"
                    r"contentinfo|masthead|site-header|page-header|top-?bar|pagination|pager)(?:$|[\s_-])|^widgets?(?:-area)?$", re.I)
COMMENTS = re.compile(r"comment|replies|respond|disqus", re.I)
DEEPEST = 150
REFERENCES = 3
# References are chosen from the first and last page of so many parts of a host.
PARTS = 16
# Pages that share more of their text than this are copies of each other.
COPIED = 0.8


class Node:
    __slots__ = ("tag", "named", "parts", "text", "size", "links", "fresh", "seen", "said")

    def __init__(self, tag: str, named: str = ""):
        self.tag, self.named, self.parts = tag, named, []
        self.text, self.size, self.links, self.fresh = "", 0, 0, True
        self.seen, self.said = 0, 0

    @property
    def nodes(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def _around(node: Node) -> bool:
    """Whether an element's names say that it surrounds an article."""
    return bool(node.named) and node.tag not in ("html", "body", "article", "main") and any(
        AROUND.search(name) and not LAYOUT.match(name) for name in node.named.split())


def parse(html: str) -> Node:
    """The element tree of a page; unclosed and stray tags are mended as browsers do."""
    root = Node("#page")
    stack, at = [root], 0
    deeper: Counter[str] = Counter()  # open elements below the deepest on the stack
    unread, open_unread = "", 0  # one of them that holds no article text
    while m := TOKEN.search(html, at):
        if m.start() > at and not open_unread:
            stack[-1].parts.append(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if deeper[tag]:
                deeper[tag] -= 1
                open_unread -= bool(open_unread) and tag == unread
                continue
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    deeper.clear()
                    open_unread = 0
                    break
            continue
        for k in range(len(stack) - 1, 0, -1) if not deeper.total() else ():
            if tag in CLOSED_BY.get(stack[k].tag, ()):
                del stack[k:]
                break
            if stack[k].tag in LISTS or stack[k].tag == "div":
                break
        node = Node(tag, " ".join("".join(x) for x in NAMED.findall(m[3])) if "=" in m[3] else "")
        if not open_unread:
            stack[-1].parts.append(node)
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag not in VOID and not m[3].endswith("/"):
            if len(stack) < DEEPEST:
                stack.append(node)
            else:
                deeper[tag] += 1
                if open_unread:
                    open_unread += tag == unread
                elif tag in UNREAD or _around(node):
                    unread, open_unread = tag, 1
    if at < len(html) and not open_unread:
        stack[-1].parts.append(html[at:])
    return root


def _measure(node: Node) -> set[str]:
    """Count the text outside links and unread elements; tell which elements lie inside."""
    inside = {node.tag} | ({"main"} if node.named == "main" else set())
    for part in node.parts:
        if not isinstance(part, Node):
            node.size += len(part.strip())
        elif part.tag == "form" or part.tag not in UNREAD:
            inside |= _measure(part)
            node.size += part.size if part.tag != "a" else 0
    node.said = "main" in inside or "h1" in inside or "article" in inside and not COMMENTS.search(node.named)
    return inside


def prune(page: Node) -> Node:
    """Drop what surrounds an article by its kind or name; measure the text that is left.

    A form or an element with a telling name stays if it holds the page's title
    or article and over half of its text: it then encloses the article.
    """
    _measure(page)
    return _prune(page, page.size / 2, False)


def _prune(node: Node, half: float, inside: bool) -> Node:
    inside |= node.tag in ("article", "main") or node.named == "main"
    kept = []
    node.size = 0
    for part in node.parts:
        if isinstance(part, Node):
            encloses = part.said and part.size > half
            if part.tag in UNREAD - {"form"} or part.tag == "header" and not inside or not encloses and (part.tag == "form" or _around(part)):
                continue
            _prune(part, half, inside)
            node.size += part.size
            node.links += part.size if part.tag == "a" else part.links
        elif part.strip():
            node.size += len(part)
            node.text += part
        kept.append(part)
    node.parts = kept
    node.said = hash((node.tag, node.text, *(n.said for n in node.nodes)))
    return node


def _equal_siblings(own: list[Node], other: list[Node]) -> list[tuple[int, int]]:
    """Positions of siblings with the same content, rising on both sides."""
    places = {n.said: k for k, n in enumerate(other) if n.size}
    pairs = [(k, places.pop(n.said)) for k, n in enumerate(own) if n.said in places]
    tops, ends, back = [], [], []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        tops[at:at + 1], ends[at:at + 1] = [b], [k]
        back.append(ends[at - 1] if at else -1)
    chosen, k = [], ends[-1] if ends else -1
    while k >= 0:
        chosen.append(pairs[k])
        k = back[k]
    return chosen[::-1]


def align(page: Node, reference: Node) -> int:
    """Simple tree matching: the size of the largest common tree from both roots down.

    Counts for each node of the page that its own text is the same on both
    sides. Siblings with the same content are partners before all others.
    """
    page.seen += page.text == reference.text
    own, other = page.nodes, reference.nodes
    total, a, b = 1, 0, 0
    for i, j in _equal_siblings(own, other):
        total += _align_siblings(own[a:i], other[b:j]) + align(own[i], other[j])
        a, b = i + 1, j + 1
    return total + _align_siblings(own[a:], other[b:])


def _next_row(best: np.ndarray, tag: int, parts: int, tags: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best matches of one sibling more with each beginning of the other list."""
    row = np.zeros_like(best)
    same = np.where(tags == tag, np.minimum(sizes, parts) + 1, 0)
    np.maximum.accumulate(np.maximum(best[1:], best[:-1] + same), out=row[1:])
    return row


def _align_siblings(own: list[Node], other: list[Node]) -> int:
    """Match siblings of equal tags in order, so that they have the most parts in common.

    Of the table of best matches only some rows are kept; the others are worked
    out again on the way back, so that long lists need little memory.
    """
    start, total = 0, 0
    while start < min(len(own), len(other)) and own[start].tag == other[start].tag:
        total += align(own[start], other[start])
        start += 1
    own, other = own[start:], other[start:]
    while own and other and own[-1].tag == other[-1].tag:
        total += align(own.pop(), other.pop())
    if not own or not other:
        return total
    numbers = {tag: k for k, tag in enumerate({n.tag for n in other})}
    tags, sizes = np.array([numbers[n.tag] for n in other]), np.array([len(n.parts) for n in other])
    rows = [(numbers.get(n.tag, -1), len(n.parts)) for n in own]
    step, kept, best = isqrt(len(own)) + 1, [], np.zeros(len(other) + 1, np.int64)
    for i, row in enumerate(rows):
        if i % step == 0:
            kept.append(best)
        best = _next_row(best, *row, tags, sizes)
    i, j = len(own), len(other)
    while i and j:
        first = (i - 1) // step * step
        table = [kept[first // step][:j + 1]]
        for row in rows[first:i]:
            table.append(_next_row(table[-1], *row, tags[:j], sizes[:j]))
        while i > first and j:
            here, above = table[i - first], table[i - first - 1]
            if here[j] == above[j]:
                i -= 1
            elif here[j] == here[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                total += align(own[i], other[j])
    return total


def _slot(node: Node) -> int:
    """Characters of running text in slots: fresh, and not in links."""
    own = len(node.text) if node.fresh else 0
    return own + sum(_slot(n) for n in node.nodes if n.tag != "a")


def _empty(node: Node) -> bool:
    """Whether the element has no text for an article; links count in running text, but not in lists of links."""
    if node.tag in RUNNING and node.tag != "li":
        return not node.size or _constant(node) and all(_empty(n) for n in node.nodes if n.tag not in INLINE)
    return not (node.text and node.fresh) and all(n.tag == "a" or _empty(n) for n in node.nodes)


def article(page: Node) -> Node:
    """The element that holds the article."""
    named, queue = [], [page]
    while queue:
        node = queue.pop()
        if node.tag in ("article", "main") or node.named == "main":
            named.append(node)
        else:
            queue += reversed(node.nodes)
    if named:
        return max(named, key=lambda n: (_slot(n), n.size - n.links))
    node = page
    while True:  # down to the lowest element that holds all text of the slots
        full = [n for n in node.nodes if not _empty(n)]
        if len(full) != 1 or node.text and node.fresh or full[0].tag in INLINE or full[0].tag in RUNNING:
            return node
        node = full[0]


def _constant(node: Node) -> bool:
    """Whether several references have the text that runs on in this element."""
    return (not node.text or node.seen > 1) and all(_constant(n) for n in node.nodes if n.tag in INLINE)


def blocks(region: Node) -> list[str]:
    """Texts of the region's blocks in page order, without the host's template."""
    found, line = [], []

    def close() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            found.append(text)
        line.clear()

    def walk(node: Node, running: bool, kept: bool, titled: bool = False) -> None:
        running |= node.tag in RUNNING or node.tag in ("article", "main")
        if node.tag not in INLINE:  # a block stays or goes as a whole
            kept = running and (titled or not _constant(node))
        for k, part in enumerate(node.parts):
            if not isinstance(part, Node):
                if kept or not running and node.fresh or not part.strip():
                    line.append(part)
            elif part.tag == "br" or part.tag in ("td", "th"):
                line.append(" ")
                walk(part, running, kept)
            elif part.tag in INLINE:
                walk(part, running, kept)
            else:
                close()
                # A heading that many articles have stays with the text below it.
                below = part.tag in HEADINGS and next((n for n in node.parts[k + 1:] if isinstance(n, Node) and n.size), None)
                walk(part, running, kept, bool(below) and below.tag not in HEADINGS and not _empty(below))
                close()

    walk(region, False, False)
    close()
    return found


def _told(page: Node, references: tuple[Node, ...]) -> None:
    """Mark the nodes of the page that are its host's template."""
    for reference in references:
        align(page, reference)
    queue, enough = [page], min(2, len(references))
    while queue:
        node = queue.pop()
        node.fresh = node.seen < enough
        queue += node.nodes


def main_text(html: str | None, *references: Node) -> str:
    """The article of a page, its blocks joined by an empty line."""
    page = prune(parse(html or ""))
    if references:
        _told(page, references)
        if not _slot(page):  # a copy of the references shows no template
            page = prune(parse(html or ""))
    return "\n\n".join(blocks(article(page)))


def _texts(page: Node) -> set[str]:
    found, queue = set(), [page]
    while queue:
        node = queue.pop()
        found.add(node.text)
        queue += node.nodes
    return found


def _shared(a: set[str], b: set[str]) -> float:
    """The part of the shorter page's text that the other page has too."""
    return sum(map(len, a & b)) / max(1, min(sum(map(len, a)), sum(map(len, b))))


def unlike(pages: list[str]) -> list[str]:
    """The first page and those that share least with the ones chosen before, without copies."""
    texts = {html: _texts(prune(parse(html))) for html in pages}
    chosen, shared = [], dict.fromkeys(texts, 0.0)
    while shared and len(chosen) < REFERENCES:
        html = min(shared, key=shared.get)
        if shared.pop(html) > COPIED:
            break
        chosen.append(html)
        shared = {other: max(x, _shared(texts[html], texts[other])) for other, x in shared.items()}
    return chosen


def _choose(batches):
    for batch in batches:
        chosen = [unlike([p["html"] for p in sorted(pages, key=lambda p: (p["page_id"], p["html"]))]) for pages in batch["pages"].to_pylist()]
        yield pa.record_batch([batch["host"], pa.array(chosen, pa.list_(pa.string()))], ["host", "chosen"])


def _extract(batches):
    host, references = None, {}
    for batch in slices(batches, "html"):
        texts = []
        for row, (html, own) in enumerate(zip(batch["html"].to_pylist(), batch["host"].to_pylist())):
            if own != host:  # pages of a host mostly follow each other
                host, references = own, {x: prune(parse(x)) for x in batch["chosen"][row].as_py() or ()}
            texts.append(main_text(html, *(page for x, page in references.items() if x != html)))
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    one row per row of ``pages`` with ``page_id``, ``url`` and ``text``: blocks in
    page order, joined by an empty line. A page without html or article has an
    empty text. The references of a host are up to three pages that are no copies
    of each other; a host of one page, or a page without URL, is read without a
    template.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    page = F.struct("page_id", "html")
    some = (pages.where("host != '' AND html IS NOT NULL").groupBy("host", F.pmod(F.xxhash64("html"), F.lit(PARTS)).alias("part"))
            .agg(F.array(F.min(page), F.max(page)).alias("ends")).groupBy("host").agg(F.flatten(F.collect_list("ends")).alias("pages")))
    # Stored, so that the join can split the pages of a large host.
    references = stored(some.mapInArrow(_choose, "host string, chosen array<string>"), "references")
    return pages.join(references, "host", "left").select("page_id", "url", "html", "host", "chosen").mapInArrow(
        _extract, pages.select("page_id", "url", F.lit("").alias("text")).schema)


def page_articles(spark, data_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    from starforge.sources.tables import read_table

    return extract_articles(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
