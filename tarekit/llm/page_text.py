"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their DOM trees are aligned with one of
them by simple tree matching, which pairs as many nodes as it can without
changing their order or depth. A node whose text stays the same on most pages
belongs to the template; what varies is content. What an element's tag or name
marks as navigation, adverts, comments and the like goes first, unless it holds
the page's article.

A host's pages are dealt into small groups that each learn the template by
themselves, so a host with a third of all pages is as much work as any other.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, combinations, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarekit.llm.arrays import use_small_batches

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
#: For pages with a quote that never closes: a tag ends at the next bracket.
PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>", re.S)
OPENING = re.compile(r"<[a-zA-Z/!?]")
LABEL = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++))""", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
BOILERPLATE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "audio", "video", "canvas"}
BOILERPLATE_LABELS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "form", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that may stand beside one of those in a name without changing what it says, as in "comment-list".
HOLDER_WORDS = {"area", "bar", "block", "bottom", "box", "buttons", "container", "left", "links", "list", "page", "posts", "reader", "right", "section", "site", "slot", "top", "user", "wrapper"}
#: Elements that end when one of these starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "select", "div", "section", "article", "main"}
#: Blocks nested deeper than this count as part of the block at this depth when trees are aligned.
DEPTH = 200


@dataclass(eq=False)
class Node:
    """An element as it stands in the page."""

    tag: str
    labels: list[str] = field(default_factory=list)
    children: list[Node | str] = field(default_factory=list)
    articles: int = 0  # article and main elements in it, itself included


@dataclass(eq=False)
class Block:
    """A block element; its text is the page's blocks from `start` to `end`."""

    tag: str
    start: int = 0
    end: int = 0
    main: bool = False
    children: list[Block] = field(default_factory=list)
    shape: int = 0
    text: int = 0


def _is_boilerplate_name(label: str) -> bool:
    words = set(re.split(r"[_-]+", label))
    return not words.isdisjoint(BOILERPLATE_LABELS) and words <= BOILERPLATE_LABELS | HOLDER_WORDS


def parse(page: str) -> Node:
    """The page's tree without comments and raw-text elements. Missing end tags are supplied.

    Takes time in proportion to the page's length, whatever its tags are.
    """
    root = Node("html")
    stack, nodes = [root], []
    places = defaultdict(list)  # of the open elements with a tag, in the stack
    unclosed = set()  # raw-text tags without an end tag in the rest of the page
    tags, at, last = TAG, 0, page.rfind(">")

    def nearest(names: set[str]) -> int:
        return max((places[name][-1] for name in names if places[name]), default=0)

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop().tag].pop()

    text = 0  # where text that is not in the tree yet starts
    while (opening := OPENING.search(page, at)) and opening.start() < last:
        start = opening.start()
        found = tags.match(page, start)
        if not found and tags is TAG and page[start + 1] not in "!?":
            found = PLAIN_TAG.match(page, start)
            tags = PLAIN_TAG if found else TAG
        if not found:
            at = start + 1
            continue
        if start > text:
            stack[-1].children.append(page[text:start])
        at = text = found.end()
        if not found[2]:
            continue
        tag, rest = found[2].lower(), found[3]
        if found[1]:
            depth = nearest({tag})
            if depth and (tag not in INLINE and tag != "p" or depth > nearest(HOLDERS)):
                close(depth)
        elif tag in RAW:
            if tag not in unclosed and not (tag == "svg" and rest.endswith("/")):
                if end := re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.I).search(page, at):
                    at = text = end.end()
                elif tag in ("script", "style"):
                    at = text = len(page)
                else:
                    unclosed.add(tag)
        elif tag in VOID:
            if tag in ("br", "hr"):
                stack[-1].children.append(" ")
        else:
            if places["head"]:
                close(places["head"][0])
            if tag in ("html", "body"):
                continue
            ended = nearest(ENDS.get(tag, set()) | (set() if tag in INLINE else {"p"}))
            if ended > nearest(HOLDERS):
                close(ended)
            node = Node(tag, " ".join(a or b or c for a, b, c in LABEL.findall(rest)).lower().split() if rest else [])
            node.articles = int(tag in ("article", "main") and not any(map(_is_boilerplate_name, node.labels)))
            nodes.append((stack[-1], node))
            stack[-1].children.append(node)
            places[tag].append(len(stack))
            stack.append(node)
    if text < len(page):
        stack[-1].children.append(page[text:])
    for parent, node in reversed(nodes):
        parent.articles += node.articles
    return root


class Group:
    """Pages that are compared with one another. Equal texts and equal shapes of trees have equal numbers."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.shapes: dict[int, tuple[str, tuple[int, ...], int]] = {}
        self.weights: dict[tuple[int, int], int] = {}

    def number(self, *key) -> int:
        return self.numbers.setdefault(key, len(self.numbers))

    def read(self, page: str) -> tuple[list[str], Block]:
        """The page's text blocks in order and the tree of its block elements, both without boilerplate."""
        root = parse(page)
        texts, piece = [], []

        def end_text() -> None:
            if text := " ".join("".join(piece).split()):
                texts.append(text)
            piece.clear()

        top = Block(root.tag)
        open_ = [(iter(root.children), top, True, False)]  # what is left, block around it, whether that ends here, whether in an article
        order, depth = [top], {id(top): 1}
        while open_:
            left, block, ends, inside = open_[-1]
            for child in left:
                if isinstance(child, str):
                    piece.append(html.unescape(child))
                    continue
                named = child.tag in BOILERPLATE or child.tag == "header" and not inside or any(map(_is_boilerplate_name, child.labels))
                if named and not (child.articles and child.articles == root.articles):
                    if child.tag not in INLINE:
                        end_text()
                    continue
                within = inside or child.tag in ("article", "main")
                if child.tag in INLINE:
                    open_.append((iter(child.children), block, None, within))
                    break
                end_text()
                if depth[id(block)] < DEPTH:
                    inner = Block(child.tag, len(texts), main=child.tag in ("article", "main") or "main" in child.labels)
                    block.children.append(inner)
                    order.append(inner)
                    depth[id(inner)] = depth[id(block)] + 1
                    open_.append((iter(child.children), inner, True, within))
                else:
                    open_.append((iter(child.children), block, False, within))
                break
            else:
                open_.pop()
                if ends is not None:
                    end_text()
                if ends:
                    block.end = len(texts)
        numbers = [self.number("block", text) for text in texts]
        for block in reversed(order):
            shapes = tuple(child.shape for child in block.children)
            block.shape = self.number("shape", block.tag, shapes)
            self.shapes[block.shape] = block.tag, shapes, 1 + sum(self.shapes[shape][2] for shape in shapes)
            block.text = self.number("text", *numbers[block.start : block.end])
        return texts, top

    def weight(self, a: int, b: int) -> int:
        """Simple tree matching of two shapes: the largest number of node pairs that keep order and depth."""
        if a == b:
            return self.shapes[a][2]
        if self.shapes[a][0] != self.shapes[b][0]:
            return 0
        if (a, b) not in self.weights:
            left, right = np.array(self.shapes[a][1], int), np.array(self.shapes[b][1], int)
            self.weights[a, b] = 1 + int(self._best(left, right, np.zeros_like(left), np.ones_like(right))[-1])
        return self.weights[a, b]

    def _best(self, left: np.ndarray, right: np.ndarray, left_texts: np.ndarray, right_texts: np.ndarray, unit: int = 1) -> np.ndarray:
        """The best sum of weights of all of `left` with each beginning of `right`; a node pair counts `unit`, an equal text one more."""
        best = np.zeros(len(right) + 1, np.int64)
        kinds, kind = np.unique(right, return_inverse=True)
        rows = {}
        for shape, text in zip(left.tolist(), left_texts.tolist()) if len(right) else ():
            if shape not in rows:
                rows[shape] = unit * np.array([self.weight(shape, other) for other in kinds.tolist()], np.int64)
            row = rows[shape][kind]
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + row + ((right_texts == text) & (row > 0))))
        return best

    def _pair(self, left: list[Block], right: list[Block]) -> list[tuple[Block, Block]]:
        """The pairs of a best matching of two lists of siblings; of equally good ones, that with the most equal texts.

        Halves one list and finds where to cut the other, so memory grows with
        their lengths and not with the product. Stretches of leaves without an
        equal text can't show any template and are left out.
        """
        pairs, open_ = [], [(left, right)]
        while open_:
            left, right = open_.pop()
            same = 0
            while same < min(len(left), len(right)) and (left[same].shape, left[same].text) == (right[same].shape, right[same].text):
                same += 1
            pairs += zip(left[:same], right[:same])
            left, right = left[same:], right[same:]
            if not any(n.children for n in left) or not any(n.children for n in right):
                if {n.text for n in left}.isdisjoint(n.text for n in right):
                    continue
            a, b = ([np.array([getattr(n, key) for n in side], int) for key in ("shape", "text")] for side in (left, right))
            unit = len(left) + len(right)
            if len(left) == 1:
                gain = np.diff(self._best(a[0], b[0], a[1], b[1], unit))
                if gain.any():
                    pairs.append((left[0], right[int(np.flatnonzero(gain)[-1])]))
                continue
            half = len(left) // 2
            before = self._best(a[0][:half], b[0], a[1][:half], b[1], unit)
            after = self._best(a[0][half:][::-1], b[0][::-1], a[1][half:][::-1], b[1][::-1], unit)[::-1]
            cut = int(np.argmax(before + after))
            open_ += [(left[:half], right[:cut]), (left[half:], right[cut:])]
        return pairs

    def match(self, a: Block, b: Block) -> list[tuple[Block, Block]]:
        """The node pairs of a best matching of two trees, as far as they can show template."""
        pairs, open_ = [], [(a, b)] if a.tag == b.tag else []
        while open_:
            a, b = open_.pop()
            pairs.append((a, b))
            open_ += self._pair(a.children, b.children)
        return pairs


def _main(top: Block) -> list[Block]:
    """The outermost article or main elements, or the whole tree if there is none."""
    out, open_ = [], [top]
    while open_:
        block = open_.pop()
        if block.main:
            out.append(block)
        else:
            open_.extend(reversed(block.children))
    return out or [top]


def _articles(pages: list[tuple[list[str], Block]]) -> list[int]:
    """A number for each page, the same for versions of one article.

    Two pages are versions if over half of the longer one's main text stands in
    blocks that both have. Where no element marks the main text, the template
    counts too, so nine tenths must be equal.
    """
    tops = [_main(top) for _, top in pages]
    texts = [{text for block in found for text in page[block.start : block.end]} for (page, _), found in zip(pages, tops)]
    sizes = [sum(map(len, text)) for text in texts]
    least = [0.9 if found[0] is top else 0.5 for (_, top), found in zip(pages, tops)]
    article = list(range(len(pages)))
    for i, j in combinations(range(len(pages)), 2):
        if article[i] != article[j] and sum(map(len, texts[i] & texts[j])) > max(least[i], least[j]) * max(sizes[i], sizes[j]):
            article = [article[i] if k == article[j] else k for k in article]
    return article


def extract_group(pages: list[str], *, share: float = 0.8, least: int = 4) -> list[str]:
    """Main texts of pages that share a template.

    A block is template if its text is the same on at least `share` of the
    pages and on `least` of them. Copies and versions of an article count as one
    page, so that they don't turn it into template.
    """
    group = Group()
    read = [group.read(page) for page in pages]
    different = list({top.text: (texts, top) for texts, top in read if texts}.values())
    articles = _articles(different)
    constant = defaultdict(set)
    if len(set(articles)) >= least:
        reference = max((top for _, top in different), key=lambda top: len(top.children))
        for (_, top), article in zip(different, articles):
            for x, y in group.match(reference, top):
                if x.text == y.text and x.end > x.start:
                    constant[x.text].add(article)
    template = {text for text, on in constant.items() if len(on) >= max(least, share * len(set(articles)))}
    out = []
    for texts, top in read:
        kept, open_ = np.ones(len(texts), bool), [top] if template else []
        while open_:
            block = open_.pop()
            if block.text in template:
                kept[block.start : block.end] = False
            else:
                open_.extend(block.children)
        out.append(" ".join(texts[k] for block in _main(top) for k in range(block.start, block.end) if kept[k]))
    return out


def _deal(rows: Iterable, size: int) -> Iterator[list]:
    """Groups of half of `size` to `size` rows, or one smaller group if there are no more."""
    rows = iter(rows)
    held = list(islice(rows, 2 * size))
    while len(held) == 2 * size:
        yield held[:size]
        held = held[size:] + list(islice(rows, size))
    if len(held) > size:
        yield held[: len(held) // 2]
        held = held[len(held) // 2 :]
    if held:
        yield held


def extract_text(pages: DataFrame, *, id: str = "page_id", url: str = "url", page: str = "html", group: int = 32, shares: int = 10_000) -> DataFrame:
    """One row for each page: `page_id`, `url` and the `text` of its blocks joined by blanks.

    Null and empty pages have an empty text. Pages without a host in their URL
    form a host of their own. Other columns are left out.

    Pages are shuffled once, by host. Hosts with more than one of `shares` equal
    shares of all pages, which are fewer than `shares`, are spread over tasks by
    a broadcast table. A task reads its pages sorted by host and holds a few
    groups at a time.
    """
    rows = pages.select(F.col(id).alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(page).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]+)", 1)))
    share = F.greatest(F.lit(group), F.ceil(F.lit(rows.count() / shares)))
    large = rows.groupBy("host").count().filter(F.col("count") > share).select("host", F.ceil(F.col("count") / share).alias("parts"))
    place = F.xxhash64(F.col("page_id").cast("string"), "url")
    dealt = rows.join(F.broadcast(large), "host", "left").withColumn("part", F.coalesce(F.pmod(place, F.col("parts")), F.lit(0))).withColumn("place", place)
    ordered = dealt.select("page_id", "url", "html", "host", "part", "place").repartition("host", "part").sortWithinPartitions("host", "part", "place", "page_id", "html")

    def run(batches):
        first = next(batches, None)
        if first is None:
            return
        found = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns[:5])))
        for _, some in groupby(found, key=itemgetter(3, 4)):
            for part in _deal(some, group):
                ids, urls, htmls, *_ = zip(*part)
                yield pa.RecordBatch.from_arrays([pa.array(ids, first.schema.field(0).type), pa.array(urls, pa.string()), pa.array(extract_group(list(htmls)), pa.string())], ["page_id", "url", "text"])

    use_small_batches(pages.sparkSession)
    return ordered.mapInArrow(run, f"page_id {rows.dtypes[0][1]}, url string, text string")


def extract_pages(spark, source: str) -> DataFrame:
    """Main text of every row of the pages table under `source`."""
    return extract_text(spark.read.parquet(f"{source}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
