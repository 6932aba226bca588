"""Takes the main text out of web pages by learning what the pages of a site have in common.

For each host some of its pages serve as patterns. Every page of the host is laid over them by
simple tree matching: the trees of elements are aligned from the root down so that as
many nodes as possible meet. Text found at the same node of nearly all pages belongs to
the site's template; text that changes from page to page is content. Elements that say
what they are (menus, footers, adverts, comments, scripts) are left out at once, and where a
page marks its article, only that is read.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import checkpointed, looked_up, small_batches, table

#: Pages of each host that the others are compared with.
PATTERNS = 3
#: Text is template where it stands on this share of a host's pages, of which there must be so many.
TEMPLATE_SHARE, LEAST_PAGES = 0.9, 5
#: Pairs of children up to which two nodes are aligned in order; beyond, their texts are compared as one set.
PAIRS_ALIGNED = 250_000

#: Elements nested deeper than this are taken as text of the one around them.
DEEPEST = 100

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Blocks of running text; together they are one slot of the page, however many there are.
FLOW = frozenset("address blockquote caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre "
                 "summary table tbody td tfoot th thead tr ul".split())
UNREAD = frozenset("applet aside audio button canvas datalist dialog footer frameset iframe math menu nav noscript object script "
                   "select style svg template textarea title video".split())
#: An open element of the second set ends where one of the first begins.
IMPLIED_ENDS = {tag: (frozenset([tag]), frozenset(["ul", "ol"])) for tag in ("li", "option")} | {
    tag: (frozenset(["dt", "dd"]), frozenset(["dl"])) for tag in ("dt", "dd")} | {
    tag: (frozenset(["td", "th"]), frozenset(["table"])) for tag in ("td", "th")} | {
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table"]))}
#: Words in class, id and role that name what is not the article.
ASIDES = frozenset("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
                   "consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
                   "notice notices notification pager pagination popup promo promotion recommended related reply respond search share sharing "
                   "sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An element that holds others, or a slot: running text between such elements (label empty)."""

    __slots__ = ("label", "children", "texts", "tag", "aside")

    def __init__(self, label: str, tag: str = "", aside: bool = False):
        self.label, self.tag, self.aside = label, tag, aside
        self.children: list[Node] = []
        #: (text, whether all of it is a link, whether it is a main heading)
        self.texts: list[tuple[str, bool, bool]] = []


class _Page(HTMLParser):
    """Reads a page into nodes; tolerates elements that are never closed or never opened."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        # Open elements: tag, its node if it has one.
        self.open: list[tuple[str, Node | None]] = [("", self.root)]
        self.open_tags: Counter = Counter()
        self.nodes = [self.root]
        self.unread = 0
        self.text: list[str] = []
        self.linked = self.bare = False
        self.in_link = self.heading = self.found = False
        self.feed(html)
        self.close()
        self.end_block()

    def updatepos(self, i: int, j: int) -> int:
        # Line numbers, which the base class keeps, are not needed.
        return j

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            within = self.nodes[-1]
            if not within.children or within.children[-1].label:
                within.children.append(Node(""))
            within.children[-1].texts.append((text, self.linked and not self.bare, self.heading))
            if self.heading:
                self.keep_open_nodes()
        self.text.clear()
        self.linked = self.bare = False

    def keep_open_nodes(self) -> None:
        """Nothing around the page's heading or article is an aside, whatever it is called."""
        if not self.found:
            self.found = True
            for node in self.nodes:
                node.aside = node.aside and node.tag == "header"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        self.in_link = False
        if tag in VOID:
            return
        if tag in IMPLIED_ENDS:
            self.end_first(*IMPLIED_ENDS[tag])
        else:
            self.end_first(frozenset(["p"]), frozenset(["td", "th", "table", "button", "object"]))
        self.heading = tag == "h1"
        said = {k: v or "" for k, v in attrs}
        hidden = "hidden" in said or "display:none" in said.get("style", "").replace(" ", "").lower()
        node = None
        if self.unread or tag in UNREAD or hidden:
            self.unread += 1
        else:
            names = " ".join(said.get(k, "") for k in ("class", "id", "role"))
            if len(self.nodes) < DEEPEST and (tag not in FLOW or names.strip()):
                words = {w.lower() for w in _WORDS.findall(names)}
                role = "main" if said.get("role") == "main" else tag
                outside = tag == "form" or tag == "header" and all(n.tag not in ("article", "main") for n in self.nodes)
                # The class of the whole page often changes with its topic.
                label = tag if tag in ("html", "body") else f"{tag} {' '.join(sorted(words))}"
                node = Node(label, role, tag not in ("html", "body") and (outside or not words.isdisjoint(ASIDES)))
                self.nodes[-1].children.append(node)
                self.nodes.append(node)
                if role in ("article", "main") and not node.aside:
                    self.keep_open_nodes()
        self.open.append((tag, node))
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # HTML ignores the slash of elements such as <div/>.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.end_first(frozenset([tag]), frozenset())

    def end_first(self, tags: frozenset, within: frozenset) -> None:
        """Close the innermost open element with one of the tags, and all in it, unless one of ``within`` comes first."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                self.end_block()
                self.heading = self.in_link = False
                for tag, node in self.open[depth:]:
                    self.open_tags[tag] -= 1
                    if node is not None:
                        self.nodes.pop()
                    elif self.unread:
                        self.unread -= 1
                del self.open[depth:]
                return
            if self.open[depth][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)
            if self.in_link:
                self.linked = True
            elif not data.isspace():
                self.bare = True


def _outermost(node: Node, tag: str) -> list[Node]:
    if node.tag == tag:
        return [node]
    return [found for child in node.children for found in _outermost(child, tag)]


def _pruned(node: Node) -> None:
    node.children = [child for child in node.children if not child.aside]
    for child in node.children:
        _pruned(child)


def read_page(html: str | None) -> tuple[Node, bool]:
    """What a page may have as content, without its asides, and whether the page marks it as its article."""
    root = _Page(html or "").root
    _pruned(root)
    for tag in ("article", "main"):
        marked = _outermost(root, tag)
        if marked:
            whole = Node("page")
            whole.children = marked
            return whole, True
    return root, False


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))


def pattern_of(node: Node) -> list:
    """The tree as plain lists [label, children]; a slot has hashes of its texts as children."""
    return [node.label, [pattern_of(c) for c in node.children] if node.label else [_hash(t) for t, _, _ in node.texts]]


def _all_hashes(pattern: list) -> list[int]:
    return [h for child in pattern[1] for h in _all_hashes(child)] if pattern[0] else pattern[1]


def _slots(node: Node) -> Iterator[Node]:
    if not node.label:
        yield node
    for child in node.children:
        yield from _slots(child)


def aligned(node: Node, pattern: list) -> tuple[int, list[tuple[Node, list[int]]]]:
    """Simple tree matching: how many nodes meet, and which slots, each with the texts at that place of the pattern."""
    if node.label != pattern[0]:
        return 0, []
    if not node.label:
        return 1, [(node, pattern[1])]
    ours, theirs = node.children, pattern[1]
    if len(ours) * len(theirs) > PAIRS_ALIGNED:
        every = _all_hashes(pattern)
        return 1, [(slot, every) for slot in _slots(node)]
    above: list[tuple[int, tuple]] = [(0, ())] * (len(theirs) + 1)
    for child in ours:
        row = [(0, ())]
        for k, other in enumerate(theirs):
            best = max(above[k + 1], row[k], key=lambda x: x[0])
            size, pairs = aligned(child, other)
            if size and above[k][0] + size > best[0]:
                best = (above[k][0] + size, (above[k][1], pairs))
            row.append(best)
        above = row
    size, chain = above[-1]
    found = []
    while chain:
        chain, pairs = chain
        found += pairs
    return size + 1, found


def _closest(page: Node, patterns: list[list]) -> tuple[int, list[tuple[Node, list[int]]]]:
    """Number of the pattern with which most nodes meet, and the slots that do."""
    matches = [aligned(page, p) for p in patterns]
    best = max(range(len(matches)), key=lambda k: matches[k][0])
    return best, matches[best][1]


def main_text(html: str | None, patterns: list[list] = (), template: frozenset[tuple[int, int]] = frozenset()) -> str:
    """The article of a page: its blocks in order, with an empty line between them.

    ``template`` names texts, by pattern and hash, that belong to the site.
    """
    page, marked = read_page(html)
    if template:
        best, pairs = _closest(page, patterns)
        for slot, texts in pairs:
            fixed = {h for h in texts if (best, h) in template}
            if fixed:
                slot.texts = [t for t in slot.texts if _hash(t[0]) not in fixed]
    if not marked:
        for slot in _slots(page):
            if 2 * sum(linked for _, linked, _ in slot.texts) > len(slot.texts):
                slot.texts = [t for t in slot.texts if t[2]]
        part = _main_part(page)
        for slot in _slots(page):
            if slot not in part:
                slot.texts = [t for t in slot.texts if t[2]]
    return "\n\n".join(text for slot in _slots(page) for text, _, _ in slot.texts)


def _main_part(page: Node) -> set[Node]:
    """The slots of the innermost element that holds most of the text."""
    size = lambda node: sum(len(t) for slot in _slots(node) for t, _, _ in slot.texts)
    node, whole = page, size(page)
    while True:
        inner = next((c for c in node.children if c.label and 4 * size(c) > 3 * whole), None)
        if inner is None:
            return set(_slots(node))
        node = inner


def _host() -> Column:
    return F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)", 1))


def _patterns(pages: DataFrame) -> DataFrame:
    """(host, patterns): some pages of every host, chosen by a hash of their ids, as ``pattern_of`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            patterns = [json.dumps(pattern_of(read_page(html.as_py())[0]), separators=(",", ":")) for html in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(patterns, pa.string())], ["host", "pattern"])

    named = pages.where("host <> '' and page_id is not null")
    picks = named.groupBy("host").agg(F.array(*(F.min(F.struct(F.xxhash64(F.lit(k), "page_id").alias("order"), F.col("page_id").alias("pick"))).pick
                                                for k in range(PATTERNS))).alias("picks"))
    picks = looked_up(picks.select("host", F.explode(F.array_distinct("picks")).alias("page_id")))
    return (named.join(picks, ["host", "page_id"], "left_semi").select("host", "html").mapInArrow(run, "host string, pattern string")
            .groupBy("host").agg(F.slice(F.array_sort(F.collect_set("pattern")), 1, PATTERNS).alias("patterns")))


def _template(pages: DataFrame) -> DataFrame:
    """(host, template): texts that stand at one place of nearly all pages of a host, as (pattern, text).

    A page that shares most of its text with its pattern is a copy and tells nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        known: dict[str, list[list]] = {}
        for batch in small_batches(batches, 500):
            for host, html, texts in zip(*(batch.column(k).to_pylist() for k in range(3))):
                patterns = known.get(host) or known.setdefault(host, [json.loads(p) for p in texts])
                page, _ = read_page(html)
                best, pairs = _closest(page, patterns)
                alike, same = set(), 0
                for slot, theirs in pairs:
                    theirs = set(theirs)
                    for text, _, _ in slot.texts:
                        if (h := _hash(text)) in theirs:
                            alike.add(h)
                            same += len(text)
                if 2 * same <= sum(len(t) for slot in _slots(page) for t, _, _ in slot.texts):
                    seen[host, best, None] += 1
                    seen.update((host, best, h) for h in alike)
            if len(known) > 10_000:
                known.clear()
        rows = [(host, pattern, text and text - (1 << 63), n) for (host, pattern, text), n in seen.items()]
        for k in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k:k + 10_000]), types)], ["host", "pattern", "text", "n"])

    types = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
    seen = checkpointed(pages.select("host", "html", "patterns").mapInArrow(run, "host string, pattern int, text long, n long")
                        .groupBy("host", "pattern", "text").agg(F.sum("n").alias("n")))
    whole = seen.where("text is null").select("host", "pattern", F.col("n").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    return (seen.where("text is not null").join(whole, ["host", "pattern"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list(F.struct("pattern", "text")).alias("template")))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    text is the article as ``main_text`` gives it, n_chars its length. Null and empty
    pages, and those without an article, have an empty text. Pages without a host in
    their url, and hosts with few pages, are read without a template. Repeated rows stay;
    other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", _host().alias("host"))
    patterns = looked_up(_patterns(pages))
    template = looked_up(_template(pages.join(patterns, "host")).join(patterns, "host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in small_batches(batches, 500):
            texts = []
            for host, html, patterns, fixed in zip(*(batch.column(k).to_pylist() for k in range(1, 5))):
                if fixed and host not in known:
                    if len(known) > 10_000:
                        known.clear()
                    known[host] = ([json.loads(p) for p in patterns], frozenset((f["pattern"], f["text"] + (1 << 63)) for f in fixed))
                texts.append(main_text(html, *(known[host] if fixed else ())))
            row = batch.column(0)
            yield pa.record_batch([row, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["row", "text", "n_chars"])

    rows = pages.join(template, "host", "left").select(F.struct("page_id", "url").alias("row"), "host", "html", "patterns", "template")
    schema = rows.select("row", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return rows.mapInArrow(run, schema).select("row.page_id", "row.url", "text", "n_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extracted(table(spark, data_dir, "pages"))
