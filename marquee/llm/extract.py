"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Their element trees are aligned by
simple tree matching, a few dozen pages at a time. A place that says the same on
several pages which otherwise differ belongs to the template; places that vary hold
content, and so do an article's headings before them. The text is that of the page's articles or main element if these hold
nearly all of the varying text, else all varying text. Elements that by name or class are menus, footers, adverts and the
like are left out from the start, as their text varies too, but not if they hold
the article itself. A page that has no
other page to be compared with is read by those names alone.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tree_matching import Matching, Shape

PAGES_TOGETHER = 32
# Pages of a template that must say the same before a place counts as fixed.
MIN_SUPPORT = 3
# Share of a page's text that its articles or main element must hold to stand for the page.
MAIN_SHARE = 0.8
# Hosts with more pages than are aligned together are named to every executor, so that
# pages are shuffled once, up to this many.
BROADCAST_HOSTS = 1_000_000

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset("script style noscript template nav footer aside form button select textarea iframe "
                    "svg canvas head title dialog menu".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th tr table ul ol dl div section "
                   "article main header address figure caption hr body html".split())
CONTAINERS = frozenset("html body div section article main #page".split())
# An opening tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"tr"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A class or id counts if all of it names such a part: "site-footer" does, "side-effects" does not.
_PART = (r"(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|sidebar|side|menu|nav|navs|navbar|navigation|"
         r"breadcrumbs?|footer|comments?|disqus|cookies?|consent|notices?|newsletter|subscribe|popup|modal|share|"
         r"social|related|widget|toolbar|masthead|login|search)")
BOILERPLATE = re.compile(
    rf"(?<!\S)(?:(?:site|page|main|top|bottom|primary|secondary|global|mobile|post|article|entry|blog)[_-]+)*{_PART}"
    rf"(?:[_-]+(?:{_PART}|container|wrap|wrapper|inner|area|bar|box|block|lists?|links?|items?|icons?|buttons?|posts?|"
    r"articles?|stories|section|title|form|[0-9][0-9x]*))*(?!\S)", re.IGNORECASE)
# Parts that list other articles, such as teasers and readers' comments.
LISTING_TAGS = frozenset("nav footer aside".split())
LISTING = re.compile(r"comment|disqus|related", re.IGNORECASE)
# Elements whose text is never shown as part of the page.
UNSEEN = frozenset("script style noscript template select textarea iframe svg canvas head title".split())
SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """An element. ``parts`` holds its strings and child elements in order."""

    tag: str
    skipped: bool = False
    parts: list = field(default_factory=list)
    fixed: bool = False
    listing: bool = False
    said: str = ""
    shape: Shape | None = None

    @property
    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


def _show(nodes: list[Node]) -> None:
    """Read these elements after all, unless their text is never shown."""
    if not any(node.tag in UNSEEN for node in nodes):
        for node in nodes:
            node.skipped = False


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        self.open = [self.root]
        # For each article or main element, the skipped elements around it.
        self.articles = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end({"p"}, {"article", "div", "section", "td", "body", "li", "blockquote"})
        if tag in CLOSES:
            self._end(CLOSES[tag], {"ul", "ol", "dl", "table"})
        around = {node.tag for node in self.open} if tag in ("header", "section") else ()
        # Headings and sections of an article have ids made from their titles.
        told = ("class", "role") if tag in HEADINGS or tag == "section" and "article" in around else ("class", "id", "role")
        names = " ".join(v for k, v in attrs if k in told and v)
        node = Node(tag, tag in SKIPPED or tag == "header" and not {"article", "main"}.intersection(around)
                    or bool(names and tag not in ("html", "body", "article", "main") and BOILERPLATE.search(names)))
        node.listing = node.skipped and (tag in LISTING_TAGS or bool(LISTING.search(names)))
        if tag in ("article", "main"):
            self.articles.append([outer for outer in self.open if outer.skipped])
            if tag == "main" or not any(outer.listing for outer in self.open):
                _show(self.articles[-1])
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def _end(self, tags, within):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def handle_endtag(self, tag):
        if tag == "br":
            self.open[-1].parts.append(Node("br"))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    """The element tree of a page, however badly its tags are closed."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    if builder.articles and not blocks(builder.root):
        for around in builder.articles:
            _show(around)
    return builder.root


def blocks(node: Node) -> list[str]:
    """The texts of a tree block by block, white space as one space, without
    skipped and fixed elements."""
    out, line = [], []

    def flush():
        text = SPACE.sub(" ", "".join(line)).strip()
        if text:
            out.append(text)
        line.clear()

    stack = [iter(node.parts)]
    ends = [node.tag in BLOCKS]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                flush()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not (part.skipped or part.fixed):
            if part.tag in BLOCKS:
                flush()
            stack.append(iter(part.parts))
            ends.append(part.tag in BLOCKS)
    flush()
    return out


def align(a: list[Node], b: list[Node], matching: Matching) -> list[tuple[Node, Node]]:
    """Pairs of elements of two lists of sibling trees, in order. Elements that say
    the same are paired first, the others between them by simple tree matching."""
    at = {}
    for j, node in enumerate(b):
        if node.said:
            at.setdefault((node.tag, node.said), j)
    pairs, i0, j0 = [], 0, 0
    for i, node in enumerate(a):
        j = at.get((node.tag, node.said), -1)
        if j >= j0:
            pairs += matching.align(a[i0:i], b[j0:j])
            pairs.append((node, b[j]))
            i0, j0 = i + 1, j + 1
    return pairs + matching.align(a[i0:], b[j0:])


def _places(node: Node) -> list[Node]:
    """The elements in which a template may say something: not those within a
    sentence, as the sentence would lose words."""
    if node.tag not in CONTAINERS and any(isinstance(part, str) and part.strip() for part in node.parts):
        return []
    return [child for child in node.children if not child.skipped]


def _note_texts(page: Node, matching: Matching) -> set[tuple[str, str]]:
    """Note in every place of a page what it says and its shape; returns all that is said."""
    found, left, seen = set(), _places(page), []
    while left:
        node = left.pop()
        if node.tag not in CONTAINERS:
            node.said = "\n".join(blocks(node))
            if node.said:
                found.add((node.tag, node.said))
        places = _places(node)
        seen.append((node, places))
        left += places
    for node, places in reversed(seen):
        node.shape = matching.shape(node.tag, [place.shape for place in places])
    return found


def find_template(pages: list[Node]) -> None:
    """Mark the places of a host's pages that belong to their template.

    A place belongs to it if several pages with mostly other text say the same
    there, and at least half of such pages that have elements of its kind there. So
    pages of another layout do not count against it. Copies of a page say nothing about the
    template, but it is marked in them too. Pages are compared with one of them, and
    then with others as long as these say things that several pages say and that
    have not been settled."""
    texts = [tuple(blocks(page)) for page in pages]
    distinct = {text: k for k, text in enumerate(texts)}
    if len(distinct) <= MIN_SUPPORT:
        return
    matching = Matching()
    said = [_note_texts(page, matching) for page in pages]
    count = Counter(place for k in distinct.values() for place in said[k])
    open_ = {place for place, n in count.items() if n > MIN_SUPPORT}
    for k in distinct.values():
        if not open_.isdisjoint(said[k]):
            open_ -= _mark_template(pages, k, texts, set(distinct.values()), matching)
    for page in pages:
        _keep_headings(page)


def _keep_headings(page: Node) -> None:
    """Take back headings of an article that stand before text of its own: recipes
    all say "Ingredients", but it belongs to what follows."""
    left, own = [(page, False)], False  # From the end; ``own``: the page's own text comes next.
    while left:
        part, inside = left.pop()
        if isinstance(part, str):
            own = own or bool(part.strip())
        elif part.fixed:
            own = own and inside and part.tag in HEADINGS
            part.fixed = not own
        elif not part.skipped:
            if part.tag in ("article", "main"):
                inside, own = True, False
            left += [(child, inside) for child in part.parts]


def _mark_template(pages: list[Node], k: int, texts: list[tuple[str, ...]], distinct: set[int],
                   matching: Matching) -> set[tuple[str, str]]:
    """Compare all pages with page ``k`` and mark the template places found; returns
    what was said in places with enough pages to decide."""
    first = set(texts[k])
    same, there, places = Counter(), Counter(), {}
    for n, page in enumerate(pages):
        counts = n in distinct and 2 * len(first.intersection(texts[n])) < len(texts[n])
        level = [(pages[k], page)]
        while level:
            a, b = level.pop()
            if a.said and a.said == b.said:
                same[id(a)] += counts
                places.setdefault(id(a), []).append(b)
            x, y = _places(a), _places(b)
            tags = {node.tag for node in y}
            there.update(id(node) for node in x if counts and node.tag in tags)
            level += align(x, y, matching)
    settled = set()
    for key, support in same.items():
        if support >= MIN_SUPPORT:
            settled.add((places[key][0].tag, places[key][0].said))
            if 2 * support >= there[key]:
                for node in places[key]:
                    node.fixed = True
    return settled


def weight(node: Node) -> int:
    """Characters in a tree, without skipped and fixed elements."""
    total, left = 0, [node]
    while left:
        for part in left.pop().parts:
            if isinstance(part, str):
                total += len(part)
            elif not (part.skipped or part.fixed):
                left.append(part)
    return total


def main_text(page: Node) -> str:
    """The blocks of the page's articles or main element, and of a top heading beside
    them. Where these are missing or leave out much of the text, all blocks of the page."""
    found, left = [], [page]
    while left:
        node = left.pop()
        if node.tag in ("article", "main", "h1"):
            found.append(node)
        else:
            left += [child for child in reversed(node.children) if not (child.skipped or child.fixed)]
    if sum(weight(node) for node in found if node.tag != "h1") < MAIN_SHARE * weight(page):
        found = [page]
    return "\n".join(line for node in found for line in blocks(node))


def extract_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    A null page is an empty one, and a page without text gives an empty text. A
    null url is a host of its own. Repeated rows give a row each; other columns
    are ignored. A host with many pages is handled in groups of some
    ``PAGES_TOGETHER`` pages.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        F.lower(F.coalesce(F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1), F.lit(""))).alias("host"))
    large = (rows.groupBy("host").agg(F.ceil(F.count("*") / PAGES_TOGETHER).alias("groups"))
             .where("groups > 1").checkpoint())
    if large.count() <= BROADCAST_HOSTS:
        large = F.broadcast(large)
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    # Dealt out by host and part, or a large host would stay in the task of its join.
    placed = rows.join(large, "host", "left").withColumn("part", part).repartition("host", "part")

    def extract(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["page_id", "url"])
        trees = [parse(html or "") for html in group["html"]]
        find_template(trees)
        return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": list(map(main_text, trees))})

    return placed.select("host", "part", "page_id", "url", "html").groupBy("host", "part").applyInPandas(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a folder of tables, with its length."""
    return extract_texts(spark.read.parquet(f"{folder}/pages.parquet")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
