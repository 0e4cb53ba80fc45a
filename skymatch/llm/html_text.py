"""Main text of web pages by wrapper induction.

Pages of one host and layout come from the same templates. Their DOM trees are aligned with the tree of
a reference page of theirs by simple tree matching. A node whose text is the same on nearly
all pages is part of the template; a slot whose text varies holds content. Parts that HTML
itself marks as no content (menus, scripts and so on) are left out before. The name of a class is a
hint only: a part named like a sidebar or a notice stays if it holds the heading or nearly all text.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.llm.staging import staged
from skymatch.llm.url_filter import host_and_path
from skymatch.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
SKIPPED = frozenset(
    "head nav footer aside script style noscript template button select textarea iframe object svg canvas audio video menu dialog".split()
)
#: Words of class, id and role that may mark menus, sidebars, notices, adverts and reader comments.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice alert "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary contentinfo footer search share sharing "
    "social related newsletter subscribe popup modal comment comments disqus replies".split()
)
#: Words that say nothing about a part when they end its name, as in "related-posts".
PLAIN_WORDS = frozenset("area bar block box button buttons container content inner item items link links list outer panel posts row section slot unit widget wrap wrapper".split())
#: Words with which a name tells what the page around has or lacks, as in "with-sidebar".
STATE_WORDS = frozenset("has hide is no not show with without".split())
#: A part with a larger share of a page's text than this is no side matter, whatever its name.
MAIN_SHARE = 0.9
#: Elements whose start and end end a block of text; all others are part of the text around them.
BLOCKS = frozenset(
    "html body main article section header hgroup address div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption details summary fieldset center hr".split()
)
#: An element on the left is closed by the start of one on the right.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
MAX_DEPTH = 100

#: Share of a host's pages, and least number of pages, on which a constant text is template.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 5
#: Numbers that the matching of two trees keeps at once; it computes the others again.
KEPT_NUMBERS = 1 << 22


def _side_name(marks: str) -> bool:
    """Whether a name among ``marks`` ends with a word for side matter; "share-price" does not."""
    for name in marks.lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        while len(words) > 1 and words[-1] in PLAIN_WORDS:
            words.pop()
        if words and words[-1] in SKIPPED_WORDS and STATE_WORDS.isdisjoint(words):
            return True
    return False


class _Reader(HTMLParser):
    """Collects the blocks of text with the path of elements that holds each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # tag, skipped, inside an article, hints
        self.nodes: list[tuple[int, str]] = []  # depth and tag, in page order; "#" is a text
        self.texts: list[str] = []
        self.in_article: list[bool] = []
        self.hints: list[tuple[int, ...]] = []  # of each text, the doubtful parts that hold it
        self.headings: list[bool] = []
        self.headers: set[int] = set()  # hints that are headers of the page
        self._hints = 0
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            depth = sum(tag in BLOCKS for tag, *_ in self.open[:MAX_DEPTH])
            self.nodes.append((depth, "#"))
            self.texts.append(text)
            self.in_article.append(bool(self.open) and self.open[-1][2])
            self.hints.append(self.open[-1][3] if self.open else ())
            self.headings.append(any(tag == "h1" for tag, *_ in self.open))

    def _pop(self, index: int) -> None:
        before = self.open[index - 1][3] if index else ()
        if any(tag in BLOCKS or skipped for tag, skipped, *_ in self.open[index:]) or self.open[index:] and self.open[-1][3] != before:
            self._end_block()
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, skipped, article, hints = self.open[-1] if self.open else ("", False, False, ())
        if tag in VOID:
            if not skipped:
                self._end_block() if tag == "hr" else self._text.append(" " if tag == "br" else "")
            return
        for i in range(len(self.open) - 1, -1, -1):
            if tag in CLOSED_BY.get(self.open[i][0], ()):
                self._pop(i)
                _, skipped, article, hints = self.open[-1] if self.open else ("", False, False, ())
                break
            if self.open[i][0] in BLOCKS:
                break
        if not skipped:
            marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            skipped = tag in SKIPPED
            header = not article and (tag == "header" or "header" in re.split(r"[^a-z]+", marks.lower()))  # an article's own header has its title
            hinted = tag == "form" or header or bool(marks) and tag not in ("html", "body", "main") and _side_name(marks)
            if skipped or hinted or tag in BLOCKS:
                self._end_block()
            if hinted and not skipped:
                self._hints += 1
                hints = (*hints, self._hints)
                if header:
                    self.headers.add(self._hints)
            if tag in BLOCKS and not skipped:
                self.nodes.append((min(sum(t in BLOCKS for t, *_ in self.open), MAX_DEPTH), tag))
        self.open.append((tag, skipped, article or tag in ("article", "main"), hints))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                return self._pop(i)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self._text.append(data)

    def main_texts(self) -> list[bool]:
        """For each text, whether it belongs to the main part, now that all of the page is known."""
        sizes, held = [len(t) for t in self.texts], Counter()
        for size, hints in zip(sizes, self.hints):
            held.update(dict.fromkeys(hints, size))
        main = {h for h, size in held.items() if size > MAIN_SHARE * sum(sizes)}
        first = next((hints for hints, heading in zip(self.hints, self.headings) if heading), ())
        main.update(h for h in first if h not in self.headers)
        kept = [main.issuperset(hints) for hints in self.hints]
        if any(self.in_article):
            # A short teaser may be marked as an article beside a long text that is not.
            inside = sum(n for n, k, a in zip(sizes, kept, self.in_article) if k and a)
            if 2 * inside >= sum(n for n, k in zip(sizes, kept) if k):
                kept = [k and a for k, a in zip(kept, self.in_article)]
        elif not any(k and h for k, h in zip(kept, self.headings)):
            # The only heading stands in the header: it is the title.
            kept = [k or h and self.headers.issuperset(set(hints) - main) for k, h, hints in zip(kept, self.headings, self.hints)]
        return kept


def read_page(html: str) -> tuple[list[tuple[int, str]], list[str]]:
    """The tree of a page as ``(depth, tag)`` in page order, and the text of each ``#`` node.

    Only texts of the main part are returned: inside of an article, if the page has one that holds
    most of the text.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._pop(0)
    reader._end_block()
    main = reader.main_texts()
    inside = iter(main)
    nodes = [node for node in reader.nodes if node[1] != "#" or next(inside)]
    return nodes, [t for t, kept in zip(reader.texts, main) if kept]


class _Node:
    __slots__ = ("tag", "number", "children", "shape", "size")

    def __init__(self, tag: str, number: int):
        self.tag, self.number, self.children, self.shape, self.size = tag, number, [], 0, 1


def _tree(nodes: list[tuple[int, str]]) -> _Node:
    """The root of a tree; texts are numbered in page order."""
    root, number = _Node("", -1), 0
    path = [(-1, root)]
    for depth, tag in nodes:
        while path[-1][0] >= depth:
            path.pop()
        node = _Node(tag, number if tag == "#" else -1)
        number += tag == "#"
        path[-1][1].children.append(node)
        path.append((depth, node))

    def seal(node: _Node) -> int:
        node.shape = hash((node.tag, *map(seal, node.children)))
        node.size = 1 + sum(child.size for child in node.children)
        return node.shape

    seal(root)
    return root


class _Matching:
    """Simple tree matching of two trees, in which subtrees of equal shape are compared once.

    Memory grows with the longer list of children, not with the number of their pairs.
    """

    def __init__(self):
        self.scores: dict[tuple[int, int], int] = {}

    def score(self, a: _Node, b: _Node) -> int:
        """Most nodes that two trees share in order."""
        if a.tag != b.tag:
            return 0
        if a.shape == b.shape:
            return a.size
        if not a.children or not b.children:
            return 1
        shapes = a.shape, b.shape
        if shapes not in self.scores:
            same, left, right = self._ends(a, b)
            total = 1 + sum(x.size for x, _ in same)
            if left and right:
                row, weights = np.zeros(len(right) + 1, np.int32), self._weights(right)
                for x in left:
                    row = self._next(row, weights(x))
                total += int(row[-1])
            if len(self.scores) >= KEPT_NUMBERS:
                self.scores.clear()
            self.scores[shapes] = total
        return self.scores[shapes]

    def texts(self, a: _Node, b: _Node) -> list[tuple[int, int]]:
        """Numbers of the texts that the best matching pairs."""
        if a.tag != b.tag:
            return []
        same, left, right = self._ends(a, b)
        found = [(a.number, b.number)] if a.tag == "#" else []
        for x, y in same + (self._pairs(left, right) if left and right else []):
            found += self.texts(x, y)
        return found

    @staticmethod
    def _ends(a: _Node, b: _Node) -> tuple[list[tuple[_Node, _Node]], list[_Node], list[_Node]]:
        """Children of equal shape at either end, which match in full as no other pairing can exceed, and the rest."""
        left, right = a.children, b.children
        short = min(len(left), len(right))
        head = next((i for i in range(short) if left[i].shape != right[i].shape), short)
        tail = next((i for i in range(short - head) if left[-1 - i].shape != right[-1 - i].shape), short - head)
        same = [*zip(left[:head], right[:head]), *zip(left[len(left) - tail :], right[len(right) - tail :])]
        return same, left[head : len(left) - tail], right[head : len(right) - tail]

    def _weights(self, right: list[_Node]):
        """A function that gives the scores of a node with each of ``right``."""
        kinds = {y.shape: y for y in right}
        number = {shape: i for i, shape in enumerate(kinds)}
        places = np.array([number[y.shape] for y in right])
        rows: dict[int, np.ndarray] = {}

        def weights(x: _Node) -> np.ndarray:
            if x.shape not in rows:
                if len(rows) * len(right) >= KEPT_NUMBERS:
                    rows.clear()
                rows[x.shape] = np.array([self.score(x, y) for y in kinds.values()], np.int32)[places]
            return rows[x.shape]

        return weights

    @staticmethod
    def _next(row: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Best scores with one more node on the left, by the number of nodes on the right."""
        new = row.copy()
        np.maximum(row[1:], row[:-1] + weights, out=new[1:])
        return np.maximum.accumulate(new)

    def _pairs(self, left: list[_Node], right: list[_Node]) -> list[tuple[_Node, _Node]]:
        """The nodes that the best matching of two lists pairs.

        Only some rows of scores are kept; those between are computed again on the way back.
        """
        weights, row = self._weights(right), np.zeros(len(right) + 1, np.int32)
        every = math.isqrt(len(left) - 1) + 1
        kept = []
        for i, x in enumerate(left):
            if i % every == 0:
                kept.append(row)
            row = self._next(row, weights(x))
        pairs, i, j = [], len(left), len(right)
        while i and j:
            start = (i - 1) // every * every
            rows = [kept[start // every]]
            for x in left[start:i]:
                rows.append(self._next(rows[-1], weights(x)))
            while i > start and j:
                best = rows[i - start][j]
                if best == rows[i - start - 1][j]:
                    i -= 1
                elif best == rows[i - start][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((left[i], right[j]))
        return pairs


def match_trees(a: _Node, b: _Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: most nodes that two trees share in order, and the text pairs."""
    matching = _Matching()
    return matching.score(a, b), matching.texts(a, b)


def outline(html: Column) -> Column:
    """Tree of each page as text, and the hash of each of its texts."""

    @F.arrow_udf("tree string, hashes array<long>")
    def outlined(pages: pa.Array) -> pa.Array:
        trees, hashes = [], []
        for page in pages:
            nodes, texts = read_page(page.as_py() or "")
            trees.append(" ".join(f"{depth}{tag}" for depth, tag in nodes))
            hashes.append([xxhash.xxh64_intdigest(t.encode("utf-8", "replace")) - 2**63 for t in texts])
        return pa.StructArray.from_arrays([pa.array(trees, pa.string()), pa.array(hashes, pa.list_(pa.int64()))], ["tree", "hashes"])

    return outlined(html)


@functools.lru_cache(maxsize=4096)
def _aligned(reference: str, tree: str) -> list[int]:
    """For each text of ``tree``, the number of the reference text in its slot, or -1."""
    a, b = ([(int(m[1]), m[2]) for m in re.finditer(r"(\d+)(#|[a-z]\w*)", t)] for t in (reference, tree))
    slots = [-1] * sum(tag == "#" for _, tag in b)
    for x, y in _Matching().texts(_tree(a), _tree(b)):
        slots[y] = x
    return slots


def align(reference: Column, tree: Column) -> Column:
    """Slot of the reference page that each text of a page lies in; -1 where there is none."""

    @F.arrow_udf("array<int>")
    def aligned(references: pa.Array, trees: pa.Array) -> pa.Array:
        return pa.array([_aligned(r.as_py(), t.as_py()) for r, t in zip(references, trees)], pa.list_(pa.int32()))

    return aligned(reference, tree)


def template_texts(pages: DataFrame) -> DataFrame:
    """``page_id, html_hash, dropped``: numbers of the texts that belong to a template.

    A host's pages are grouped by their outermost elements, and each such layout has a page of its
    own to align the others with.
    """
    host, _ = host_and_path(F.col("url"))
    outlines = staged(
        pages.select("page_id", F.xxhash64("html").alias("html_hash"), host.alias("host"), outline(F.col("html")).alias("o")).select("page_id", "html_hash", "host", "o.*"),
        "page-outlines",
    )
    outer = F.filter(F.split("tree", " "), lambda node: node.rlike("^[0-2][a-z]"))
    outlines = outlines.withColumn("site", F.xxhash64("host", F.array_sort(F.array_distinct(outer)))).drop("host")
    reference = outlines.groupBy("site").agg(F.min_by("tree", F.struct("html_hash", "page_id")).alias("reference"))
    slots = staged(outlines.join(staged(reference, "page-references"), "site").withColumn("slots", align(F.col("reference"), F.col("tree"))).drop("tree", "reference"), "page-slots")
    # Pages with the same texts count once, or else a copied article would look constant. Their
    # html may differ, as counters and adverts do.
    content = F.xxhash64("hashes").alias("content")
    texts = slots.select("page_id", "html_hash", "site", content, F.posexplode(F.arrays_zip("slots", "hashes")).alias("text", "s"))
    texts = texts.select("page_id", "html_hash", "site", "content", "text", "s.*")
    texts = texts.where("slots >= 0")
    by_text = texts.select("site", "slots", "hashes", "content").distinct().groupBy("site", "slots", "hashes").agg(F.count("*").alias("n"))
    by_slot = by_text.groupBy("site", "slots").agg(F.sum("n").alias("pages"), F.max("n").alias("most"), F.max_by("hashes", "n").alias("hashes"))
    constant = by_slot.where((F.col("pages") >= TEMPLATE_PAGES) & (F.col("most") >= TEMPLATE_SHARE * F.col("pages")))
    constant = staged(constant.select("site", "slots", "hashes"), "page-templates")
    return texts.join(constant, ["site", "slots", "hashes"]).groupBy("page_id", "html_hash").agg(F.collect_set("text").alias("dropped"))


def main_text(html: Column, dropped: Column) -> Column:
    """Texts of each page in page order, one a line, without those numbered in ``dropped``."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array, without: pa.Array) -> pa.Array:
        rows = []
        for page, numbers in zip(pages, without):
            left_out = set(numbers.as_py() or ())
            texts = read_page(page.as_py() or "")[1]
            rows.append("\n".join(t for i, t in enumerate(texts) if i not in left_out))
        return pa.array(rows, pa.string())

    return extracted(html, dropped)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    A null or empty page has an empty text. Pages without a host form one group. Repeated rows
    are kept and get equal texts. Other columns are not read.
    """
    dropped = staged(template_texts(pages), "page-dropped").select(F.struct("page_id", "html_hash").alias("_page"), "dropped")
    page = F.struct(F.col("page_id"), F.xxhash64("html").alias("html_hash"))
    joined = pages.select("page_id", "url", "html").join(dropped, F.col("_page").eqNullSafe(page), "left")
    read = joined.select(joined["page_id"], "url", main_text(F.col("html"), F.col("dropped")).alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
