"""Extract the main text of web pages by wrapper induction.

Pages of one host come from the same template. One page of each host serves as
its reference; the DOM trees of all its other pages are aligned with it by
simple tree matching. An aligned node whose text is the same on nearly all pages
is part of the template where it holds that text; any other text is content. The
main text of a page is the content of its article. Text that repeats at the same
path of labels is template too, so that nodes the reference lacks are also judged. This
holds for a heading that all articles of a host share as well. Parts that HTML itself
marks as navigation, forms, comments and the like are never content, even where their
text varies.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.llm.storage import broadcast_up_to, stored
from tallgrass.llm.url_filter import url_parts

#: A node is template if its text is the same on this share of at least so many different pages.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.9, 10
#: Reference pages are broadcast up to this many characters in all.
BROADCAST_CHARS = 32 << 20
#: Nodes nested more deeply than this are not aligned; their text is content.
DEEPEST = 200
#: Stands for all nodes of a path, whatever their slot.
ANY_SLOT = -2

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split())
# Elements that never hold main text.
BOILERPLATE = frozenset("""aside audio button canvas datalist dialog embed footer form head header iframe input menu nav noscript object
    script search select style svg template textarea title video""".split())
# A class, id or role made up of these words alone marks such parts.
BOILERPLATE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup
    promo promoted recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
# Words that may stand beside those without changing what they mean, and the two that need one of the last of these.
NEUTRAL_WORDS = frozenset("area bar box container list panel slot thread unit user users wrap wrapper global site".split())
HEADINGS, WHOLE_PAGE = frozenset(["header", "footer"]), frozenset(["global", "site"])
# Start tags that end an open element of the first kind, unless one of the second kind lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
CONTAINERS = BLOCKS - {"p"}
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
# What an inline element does with its text: nothing, leave it out if the block has no other, or leave it out always.
PLAIN, MARKED, HIDDEN = range(3)


def names_boilerplate(name: str) -> bool:
    """Whether a class, id or role names a part that is not main text, such as ``comment-list``."""
    words = set(re.split(r"[\W_]+", name))
    telling = words - NEUTRAL_WORDS
    return bool(telling) and telling <= BOILERPLATE_WORDS and (telling == words or not telling & HEADINGS or bool(words & WHOLE_PAGE))


class Node:
    """A block element of a page: its label for matching, its child blocks and where its text belongs.

    ``shape`` is a hash of the labels in its subtree, which has ``size`` nodes;
    ``path`` is one of the labels from the root down to it.
    """

    __slots__ = ("tag", "label", "parent", "children", "marked", "boilerplate", "article", "number", "depth", "path", "shape", "size")

    def __init__(self, tag: str, label: str, parent: Node | None, boilerplate: bool, marked: bool = False) -> None:
        self.tag, self.label, self.parent, self.children, self.number, self.marked = tag, label, parent, [], -1, marked
        self.boilerplate = boilerplate or bool(parent and parent.boilerplate)
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.path = zlib.crc32(f"/{label}".encode("utf-8", "replace"), parent.path if parent else 0)
        self.depth, self.shape, self.size = parent.depth + 1 if parent else 0, 0, 1


class Page(HTMLParser):
    """The block tree of a page and its blocks of text, from markup that may be broken."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", None, False)
        self.open, self.nodes = [self.root], [self.root]
        self.text: list[tuple[str, int]] = []
        self.inline: list[tuple[str, int]] = []  # open inline elements from the first that is not plain
        self.blocks: list[tuple[Node, str]] = []
        self.feed(html)
        self.close()
        self._end_block()
        self._apply_marks()
        for node in reversed(self.nodes):  # parts before the nodes that hold them
            parts = _parts(node)
            node.shape, node.size = hash((node.label, *[part.shape for part in parts])), 1 + sum(part.size for part in parts)

    def _apply_marks(self) -> None:
        """Make marked nodes boilerplate, but neither the main element nor the only articles, nor what holds them."""
        self._unmark([node for node in self.nodes if node.tag == "main" and not node.boilerplate])
        articles = [node for node in self.nodes if node.tag in ("article", "main") and not node.boilerplate]
        hidden: set[Node] = set()
        for node in self.nodes:  # parents come before their parts
            if node.marked or node.parent in hidden:
                hidden.add(node)
        if hidden.issuperset(articles):  # otherwise they are comments or teasers beside the article
            self._unmark(articles)
        for node in self.nodes:
            node.boilerplate = node.boilerplate or node.marked or bool(node.parent and node.parent.boilerplate)
        self.blocks = [block for block in self.blocks if not block[0].boilerplate]

    @staticmethod
    def _unmark(nodes: list[Node]) -> None:
        """Take the marks from nodes and all that hold them."""
        seen: set[Node] = set()
        for node in nodes:
            at: Node | None = node
            while at and at not in seen:
                seen.add(at)
                at.marked, at = False, at.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a declaration that begins with ``<![``; as in browsers, it ends at the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _end_block(self) -> None:
        text = " ".join("".join(piece for piece, _ in self.text).split())
        if text and not self.open[-1].boilerplate and any(kind == PLAIN and piece.strip() for piece, kind in self.text):
            self.blocks.append((self.open[-1], text))
        self.text, self.inline = [], []

    def _close_down_to(self, depth: int) -> None:
        if depth < len(self.open):
            self._end_block()
            del self.open[depth:]

    def _end_open(self, ended: set[str], barriers: set[str] | frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in ended:
                self._close_down_to(depth)
                return
            if self.open[depth].tag in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        around = self.inline[-1][1] if self.inline else PLAIN
        if around == HIDDEN:
            if tag not in VOID:
                self.inline.append((tag, HIDDEN))
            return
        if tag == "br":
            self.text.append((" ", PLAIN))
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._close_down_to(len(self.open) - 1)
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        boilerplate = tag in BOILERPLATE
        marked = tag not in ("html", "body") and (around == MARKED or any(map(names_boilerplate, marks.lower().split())))
        if tag not in BLOCKS:  # a block goes on around inline elements
            kind = HIDDEN if boilerplate else MARKED if marked else PLAIN
            if tag not in VOID and (kind or self.inline):
                self.inline.append((tag, kind))
            return
        self._end_open({"p"}, CONTAINERS)
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        self._end_block()
        if tag not in VOID:
            if tag == "header" and self.open[-1].article:
                boilerplate = marked = False  # an article's own heading
            node = Node(tag, f"{tag} {marks}", self.open[-1], boilerplate, marked)
            self.open[-1].children.append(node)
            self.open.append(node)
            self.nodes.append(node)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.inline) - 1, -1, -1):
            if self.inline[depth][0] == tag:
                del self.inline[depth:]
                return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close_down_to(depth)
                return

    def handle_data(self, data: str) -> None:
        kind = self.inline[-1][1] if self.inline else PLAIN
        if kind != HIDDEN:
            self.text.append((data, kind))

    def content_blocks(self) -> list[tuple[Node, str]]:
        """The article's blocks, or all that are not boilerplate on a page without an article."""
        in_article = [block for block in self.blocks if block[0].article]
        return in_article or self.blocks


def align(page: Node, reference: Node, known: dict[tuple[int, int], int]) -> None:
    """Match two trees top-down in order with the most pairs of nodes; number the page's nodes by their partners.

    Simple tree matching (Yang, 1991). ``known`` holds scores of subtrees by their shapes.
    """
    if page.label != reference.label:
        return
    page.number = reference.number
    rows, columns = _parts(page), _parts(reference)
    head, tail = _equal_ends(rows, columns)
    pairs = [*zip(rows[:head], columns), *zip(rows[len(rows) - tail:], columns[len(columns) - tail:], strict=True)]
    rows, columns = rows[head:len(rows) - tail], columns[head:len(columns) - tail]
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    _most_pairs(rows, columns, known, steps)
    i, j = len(steps), len(columns)
    while i and j:
        skips_row, skips_column = (bits[(j - 1) >> 3] >> (7 - (j - 1 & 7)) & 1 for bits in steps[i - 1])
        if skips_row:
            i -= 1
        elif skips_column:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((rows[i], columns[j]))
    for part, other in pairs:
        align(part, other, known)


def _parts(node: Node) -> list[Node]:
    return [child for child in node.children if not child.boilerplate] if node.depth < DEEPEST else []


def _equal_ends(rows: list[Node], columns: list[Node]) -> tuple[int, int]:
    """How many siblings at the beginning and at the end have equal shapes; no other match of them is better."""
    most = min(len(rows), len(columns))
    head = next((i for i in range(most) if rows[i].shape != columns[i].shape), most)
    tail = next((i for i in range(most - head) if rows[-1 - i].shape != columns[-1 - i].shape), most - head)
    return head, tail


def _most_pairs(rows: list[Node], columns: list[Node], known: dict[tuple[int, int], int],
                steps: list[tuple[np.ndarray, np.ndarray]] | None = None) -> int:
    """The most pairs of nodes when siblings are matched in order.

    ``steps`` gets two bits for each row and column: whether the best match of all
    siblings up to there leaves out the row, or the column.
    """
    if not rows or not columns:
        return 0
    example = {column.shape: column for column in columns}
    place = {shape: i for i, shape in enumerate(example)}
    of = np.array([place[column.shape] for column in columns])
    gains: dict[int, np.ndarray] = {}
    before = np.zeros(len(columns) + 1, np.int64)
    for row in rows:
        if row.shape not in gains:
            gains[row.shape] = np.array([_score(row, other, known) for other in example.values()])[of]
        now = np.zeros_like(before)
        np.maximum.accumulate(np.maximum(before[1:], before[:-1] + gains[row.shape]), out=now[1:])
        if steps is not None:
            steps.append((np.packbits(now[1:] == before[1:]), np.packbits(now[1:] == now[:-1])))
        before = now
    return int(before[-1])


def _score(a: Node, b: Node, known: dict[tuple[int, int], int]) -> int:
    """The most pairs of nodes between two subtrees whose roots are matched."""
    if a.shape == b.shape:
        return a.size
    if a.label != b.label:
        return 0
    if (a.shape, b.shape) not in known:
        rows, columns = _parts(a), _parts(b)
        head, tail = _equal_ends(rows, columns)
        ends = sum(part.size for part in [*rows[:head], *rows[len(rows) - tail:]])
        known[a.shape, b.shape] = 1 + ends + _most_pairs(
            rows[head:len(rows) - tail], columns[head:len(columns) - tail], known)
    return known[a.shape, b.shape]


@lru_cache(maxsize=256)
def _reference(html: str) -> Node:
    root, number = Page(html).root, 0
    waiting = [root]
    while waiting:
        node = waiting.pop()
        node.number, number = number, number + 1
        waiting += reversed(_parts(node))
    return root


def aligned_blocks(html: str | None, reference: str | None) -> list[tuple[Node, str]]:
    """A page's content blocks; their nodes have the partner's number in the reference, or -1."""
    page = Page(html or "")
    blocks = page.content_blocks()
    if blocks and reference:
        align(page.root, _reference(reference), {})
    return blocks


def page_blocks(html: str | None, reference: str | None) -> list[tuple[int, str]]:
    """(slot, text) of a page's content blocks; the slot is the partner's number in the reference, or -1."""
    return [(node.number, text) for node, text in aligned_blocks(html, reference)]


def _with_reference(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``pages`` with the HTML of their host's reference page: of those with text, the one whose hash is least."""
    order = F.xxhash64("html")
    least = stored(spark, pages.where(F.length("html") > 0).groupBy("host").agg(F.min(order).alias("chosen")), "reference-ids")
    texts = (pages.withColumn("chosen", order).join(broadcast_up_to(least, 1_000_000), ["host", "chosen"])
             .select("host", F.col("html").alias("reference")).dropDuplicates(["host"]))
    references = stored(spark, texts, "references")
    size = references.agg(F.sum(F.length("reference"))).first()[0] or 0
    return pages.join(F.broadcast(references) if size <= BROADCAST_CHARS else references, "host", "left")


def extract_text(spark: SparkSession, pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line; white space inside a block is one space. The
    text is empty, never null, for a page without content and for null HTML. Pages
    without a host in their URL count as one host. Text can only be template where at
    least ``template_pages`` different pages of a host have a node for it; smaller hosts
    keep what they repeat. Repeated rows are extracted each, an empty table gives no rows.
    """
    host, _ = url_parts(F.coalesce("url", F.lit("")))
    sources = _with_reference(spark, pages.select("page_id", "url", "html", host.alias("host")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("path", pa.int64()), ("text", pa.string())]))
        for batch in batches:
            blocks = [[{"slot": node.number, "path": node.path, "text": text} for node, text in aligned_blocks(html, reference)]
                      for html, reference in zip(batch.column("html").to_pylist(), batch.column("reference").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("page_id", "url", "host")], pa.array(blocks, kind)],
                                             ["page_id", "url", "host", "blocks"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    parsed = stored(spark, sources.select("page_id", "url", "host", "html", "reference").mapInArrow(
        parse, f"{kinds}, host string, blocks array<struct<slot:int,path:long,text:string>>"), "page-blocks")
    # Copies of a page say nothing about the template, so each different page counts once.
    # A null text stands for any, to count the pages that have the place at all.
    texts = (parsed.select("host", F.xxhash64("blocks.text").alias("page"), F.explode("blocks").alias("block"))
             .select("host", "page", "block.path", F.xxhash64("block.text").alias("text"), F.explode(F.array(F.lit(ANY_SLOT), "block.slot")).alias("slot"))
             .select("host", "page", "path", "slot", F.explode(F.array("text", F.lit(None))).alias("text")).distinct())
    place = ["host", "path", "slot"]
    counts = stored(spark, texts.groupBy(*place, "text").agg(F.count("*").alias("same"))
                    .where(F.col("same") >= TEMPLATE_SHARE * template_pages), "text-counts")
    pages_with = counts.where(F.col("text").isNull() & (F.col("same") >= template_pages)).select(*place, F.col("same").alias("pages"))
    constant = (counts.where("text is not null").join(pages_with, place).where(F.col("same") >= TEMPLATE_SHARE * F.col("pages"))
                .groupBy("host").agg(F.collect_list(F.xxhash64("path", "slot", "text")).alias("template")))
    templates = broadcast_up_to(stored(spark, constant, "templates"), 100_000)

    def is_template(block: Column) -> Column:
        keys = [F.xxhash64(block["path"], slot, F.xxhash64(block["text"])) for slot in (F.lit(ANY_SLOT), block["slot"])]
        return F.coalesce(F.arrays_overlap("template", F.array(*keys)), F.lit(False))

    content = F.filter("blocks", lambda b: ~is_template(b))
    return parsed.join(templates, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(content, lambda b: b["text"]), "\n\n").alias("text"))
