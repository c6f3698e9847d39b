"""Main text of web pages by wrapper induction.

Pages of one host share a wrapper. Every page's tree is aligned with those of
a few pages of the same layout by simple tree matching, and for each text of
these it is counted how many others say the same in the same place. What nearly
all of them repeat is template; what varies is content. Elements that never hold an
article, such as menus and forms, are left out on any page, so that a host with
a single page works as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored

MIN_PAGES = 8            # different pages that hold a place, before anything there counts as template
TEMPLATE_SHARE = 0.9     # of those pages, that repeat a text in its place
EXAMPLES = 3             # pages of a layout that all others are compared with
TABLE_CELLS = 1 << 18    # of one alignment table
MAX_KNOWN = 1 << 20      # scores kept of pairs of shapes
NODE = 1 << 24           # weight of a matched node; equal content weighs 1 and only decides between equally good matches

RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
NOISE = {"nav", "footer", "aside", "button", "select", "label", "head", "svg", "object", "menu", "dialog", *RAW}
ARTICLE = {"article", "main"}
#: Whole class names and ids; names that only mention such a part, as no-sidebar or has-comments do, say nothing.
NOISE_NAMES = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|primary|secondary|post|article|blog|social|cookie|mobile)[_-])?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|comments?|respond|cookies?|consent|notice|alert|popup|modal|"
    r"newsletter|subscribe|related|share|sharing|social|breadcrumbs?|menu|nav|navbar|navigation|footer|masthead)"
    r"(?:[_-](?:area|bar|box|buttons?|form|icons?|inner|items?|links?|list|menu|nav|notice|banner|popup|modal|consent|posts?|"
    r"articles?|section|slot|top|bottom|unit|widgets?|wrap|wrapper|container|[0-9]+))*", re.I)
#: Reader comments, which may be longer than the article and hold article elements of their own.
COMMENT_NAMES = re.compile(r"(?:(?:site|page|main|post|article|blog|user|reader|social)[_-])?(?:comments?|respond|replies)"
                           r"(?:[_-](?:area|box|body|content|form|inner|items?|list|section|text|thread|wrap|wrapper|container|[0-9]+))*", re.I)
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog"}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>?", re.S)
_ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*>?", re.I) for tag in RAW}


#: Pages of a site repeat their tags.
cache_some = lru_cache(1 << 14)


@cache_some
def _tag_number(tag: str) -> int:
    return crc32(tag.encode("utf-8", "surrogatepass"))


class Node:
    """An element, or a block of text (tag "#"), with the length of the text in it.

    `article` is the outermost article or main element around it, if any.
    """

    __slots__ = ("tag", "children", "text", "noise", "named", "article", "place", "chars", "shape", "content", "size")

    def __init__(self, tag: str, inside: Node | None = None, text: str = "") -> None:
        self.tag, self.text, self.children, self.chars = tag, text, [], len(text)
        self.noise = self.named = False
        self.article = inside.article if inside else None
        self.place = ((inside.place if inside else 0) * 1_000_003 + _tag_number(tag)) % (1 << 61)
        if tag in ARTICLE and self.article is None:
            self.article = self

    def key(self) -> int:
        """A 64-bit hash of a block's text and of the elements around it."""
        text = f"{self.place} {self.text}"
        return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@cache_some
def _names_comments(tag: str, attributes: str) -> bool:
    """Whether class or id call an element a place for reader comments."""
    return bool(attributes) and tag not in ("body", "html", "main") and any(
        COMMENT_NAMES.fullmatch(part) for name, *values in _ATTRIBUTE.findall(attributes) if name.lower() != "role"
        for part in "".join(values).split())


@cache_some
def _named_noise(tag: str, attributes: str) -> bool:
    """Whether class, id or role call an element noise."""
    if tag in ("body", "html") or tag in ARTICLE or not attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if value.lower() in NOISE_ROLES if name.lower() == "role" else any(map(NOISE_NAMES.fullmatch, value.split())):
            return True
    return False


def _without_noise(nodes: list[Node]) -> None:
    """Take noise out of a tree, given its nodes with parents first.

    An element that holds an article, or most of the page's text, is none whatever its name.
    """
    holders = set()
    for node in reversed(nodes):
        node.children = [x for x in node.children if not x.noise]
        node.chars += sum(x.chars for x in node.children)
        if node.tag in ARTICLE or any(x in holders for x in node.children):
            holders.add(node)
    for node in nodes:
        node.children = [x for x in node.children if not x.named or x in holders or 2 * x.chars > nodes[0].chars]


def parse(page: str) -> Node:
    """The tree of a page without noise; its leaves are the blocks of text, decoded, with single spaces."""
    root = Node("html")
    stack, nodes, words, at = [root], [root], [], 0

    def add(node: Node) -> None:
        stack[-1].children.append(node)
        nodes.append(node)

    def close_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            add(Node("#", stack[-1], text))

    while at < len(page):
        m = _TAG.search(page, at)
        if m is None:
            break
        words.append(html.unescape(page[at:m.start()]))
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:   # no part of the text, nor an end of the block around it
            end = None if m[1] else _ENDS[tag].search(page, at)
            at = at if m[1] else end.end() if end else len(page)
            continue
        comments = not m[1] and _names_comments(tag, m[3])
        named = comments or not m[1] and _named_noise(tag, m[3])
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            # inline elements are part of their block, but for noise, which ends with its own closing tag
            if tag in VOID or not named and stack[-1].tag != tag:
                continue
        close_block()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in ("article", "table") and tag in ("p", "li", "td"):
                    break
        elif tag not in VOID:
            if tag not in INLINE and (
                    stack[-1].tag == "p" or tag in ("li", "td", "th", "tr", "dt", "dd", "option") and stack[-1].tag == tag):
                stack.pop()
            node = Node(tag, stack[-1])
            node.noise = comments or tag in NOISE or tag == "header" and stack[-1].article is None
            node.named = named or tag == "form"   # some servers wrap whole pages in a form
            add(node)
            stack.append(node)
    words.append(html.unescape(page[at:]))
    close_block()
    _without_noise(nodes)
    return root


def blocks(node: Node) -> list[Node]:
    """The blocks of text of a tree, in page order."""
    out, left = [], [node]
    while left:
        x = left.pop()
        if x.tag == "#":
            out.append(x)
        left.extend(reversed(x.children))
    return out


def measured(root: Node) -> Node:
    """Give each node of a tree its size, and hashes of its shape (tags only) and of its content."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    for node in reversed(nodes):
        node.size = 1 + sum(x.size for x in node.children)
        node.shape = hash((node.tag, *(x.shape for x in node.children)))
        node.content = hash((node.tag, node.text, *(x.content for x in node.children)))
    return root


class Matcher:
    """Simple tree matching: the most nodes that two trees have in common, in the same order and under the same parents.

    How well two subtrees match depends on their shapes only and is kept for
    the next pages. Among equally good matches, those with equal content win.
    """

    def __init__(self) -> None:
        self.known: dict[tuple[int, int], int] = {}

    def _score(self, x: Node, y: Node) -> int:
        return 0 if x.tag != y.tag else x.size if x.shape == y.shape else self.known[x.shape, y.shape]

    def _learn(self, xs: list[Node], ys: list[Node]) -> None:
        """Work out the scores of all pairs of xs and ys, those of their children first."""
        def unknown(xs: list[Node], ys: list[Node]) -> list[tuple[Node, Node]]:
            xs, ys = {x.shape: x for x in xs}.values(), {y.shape: y for y in ys}.values()
            return [(x, y) for x in xs for y in ys if x.tag == y.tag and x.shape != y.shape and (x.shape, y.shape) not in self.known]

        left = unknown(xs, ys)
        while left:
            x, y = left[-1]
            head, tail = _equal_ends([c.shape for c in x.children], [c.shape for c in y.children])
            a, b = x.children[head:len(x.children) - tail], y.children[head:len(y.children) - tail]
            deeper = unknown(a, b)
            if deeper:
                left += deeper
                continue
            ends = sum(c.size for c in x.children) - sum(c.size for c in a)
            self.known[x.shape, y.shape] = 1 + ends + (int(self._rows(a, b, False)[-1]) // NODE if a and b else 0)
            left.pop()

    def _rows(self, xs: list[Node], ys: list[Node], table: bool) -> np.ndarray:
        """Best scores of the first i of xs with the first j of ys: for all i as a table, or for all of xs."""
        shapes = {y.shape: y for y in ys}
        place = {shape: i for i, shape in enumerate(shapes)}
        of = np.array([place[y.shape] for y in ys])
        content = np.array([y.content for y in ys], np.int64)
        contents = {y.content for y in ys}
        scores: dict[int, np.ndarray] = {}
        rows = np.zeros((len(xs) + 1 if table else 2, len(ys) + 1), np.int64)
        for i, x in enumerate(xs):
            old, new = (rows[i], rows[i + 1]) if table else (rows[i % 2], rows[1 - i % 2])
            if x.shape not in scores:
                scores[x.shape] = np.array([self._score(x, y) * NODE for y in shapes.values()], np.int64)[of]
            pairs = old[:-1] + scores[x.shape]
            if x.content in contents:
                pairs += content == x.content
            np.maximum.accumulate(np.maximum(old[1:], pairs, out=pairs), out=new[1:])
        return rows if table else rows[len(xs) % 2]

    def _aligned(self, xs: list[Node], ys: list[Node]) -> list[tuple[Node, Node]]:
        """The pairs of children in the best alignment; long lists are halved until their table is small."""
        out, left = [], [(xs, ys)]
        while left:
            xs, ys = left.pop()
            head, tail = _equal_ends([x.content for x in xs], [y.content for y in ys])
            out += zip(xs[:head], ys[:head])
            out += zip(xs[len(xs) - tail:], ys[len(ys) - tail:])
            xs, ys = xs[head:len(xs) - tail], ys[head:len(ys) - tail]
            if not xs or not ys:
                continue
            self._learn(xs, ys)
            if len(xs) > 1 and len(xs) * len(ys) > TABLE_CELLS:
                half = len(xs) // 2
                before, behind = self._rows(xs[:half], ys, False), self._rows(xs[half:][::-1], ys[::-1], False)
                at = int(np.argmax(before + behind[::-1]))
                left += [(xs[:half], ys[:at]), (xs[half:], ys[at:])]
                continue
            best, i, j = self._rows(xs, ys, True), len(xs), len(ys)
            while i and j:
                if best[i, j] == best[i - 1, j]:
                    i -= 1
                elif best[i, j] == best[i, j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    out.append((xs[i], ys[j]))
        return out

    def matched(self, a: Node, b: Node) -> list[tuple[Node, Node]]:
        """Pairs of text blocks that the match of two measured trees puts in the same place."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        out, left = [], [(a, b)]
        while left:
            a, b = left.pop()
            if a.tag == "#":
                out.append((a, b))
            else:
                left += self._aligned(a.children, b.children)
        return out


def _equal_ends(xs: list[int], ys: list[int]) -> tuple[int, int]:
    """How many items two lists share at their start, and of the others at their end."""
    most = min(len(xs), len(ys))
    head = next((i for i in range(most) if xs[i] != ys[i]), most)
    return head, next((i for i in range(most - head) if xs[-1 - i] != ys[-1 - i]), most - head)


def article_text(page: str, template: set[int]) -> str:
    """The page's content: what lies outside of noise and template.

    Text in an article element is never template, since articles may share headings. If one article or main element holds most of that, text outside of such elements is left out.
    """
    found = [x for x in blocks(parse(page)) if x.article or not template or x.key() not in template]
    chars = Counter()
    for x in found:
        chars[x.article] += x.chars
    if any(article and 2 * n > chars.total() for article, n in chars.items()):
        found = [x for x in found if x.article]
    return "\n\n".join(x.text for x in found)


def _examples(pages: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Up to EXAMPLES different pages of each group of `least` pages or more."""
    # written first, so that Spark knows their size and need not shuffle the pages where they are small
    page = F.xxhash64("html")
    picked = pages.groupBy(*keys, F.pmod(page, F.lit(EXAMPLES)).alias("part")).agg(
        F.min(page).alias("page"), F.count("*").alias("n")).groupBy(*keys).agg(
        F.collect_list("page").alias("picked"), F.sum("n").alias("n")).where(F.col("n") >= least)
    picked = stored(picked.select(*keys, F.explode("picked").alias("page")), "example-ids")
    return stored(pages.withColumn("page", page).join(picked, [*keys, "page"]).groupBy(*keys, "page").agg(
        F.min("html").alias("html")).groupBy(*keys).agg(F.sort_array(F.collect_list("html")).alias("examples")), "examples")


def host_templates(pages: DataFrame) -> DataFrame:
    """host and template: hashes of the texts that the pages of a host (host, html) have in common, each with its place.

    Pages are compared with examples of their own layout, or of the whole host
    where few pages share it. Pages with the same content count once, so that
    copies of an article don't turn it into template.
    """
    # a layout is the set of class names on the page's larger elements, without numbers
    names = F.regexp_extract_all("html", F.lit(r"(?i)<(?:body|main|article|section|div|table)\b[^>]*?\sclass\s*=\s*[\"']?([^\"'>]*)"), 1)
    pages = pages.select("host", "html", F.xxhash64(F.array_sort(F.array_distinct(F.transform(
        names, lambda x: F.regexp_replace(x, "[0-9]+", ""))))).alias("layout"))
    own = _examples(pages, ["host", "layout"], MIN_PAGES + 1)
    common = _examples(pages, ["host"], MIN_PAGES + 1).withColumnRenamed("examples", "common")

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[tuple[str, int | None], list[Node]] = {}
        matcher = Matcher()
        for batch in batches:
            rows = []
            hosts, layouts, pages, examples = batch.columns
            for i, key in enumerate(zip(hosts.to_pylist(), layouts.to_pylist(), strict=True)):
                if key not in trees:
                    if len(trees) > 100:
                        trees.clear()
                    trees[key] = [measured(parse(x)) for x in examples[i].as_py()]
                page = measured(parse(pages[i].as_py()))
                texts: dict[int, bool] = {}
                for example in trees[key]:
                    if example.content != page.content:
                        for a, b in matcher.matched(example, page):
                            if not a.article:   # text in articles is never template
                                text = a.key()
                                texts[text] = texts.get(text, False) or a.text == b.text
                content = crc32("\n".join(x.text for x in blocks(page)).encode("utf-8", "surrogatepass")) << 30 ^ page.size
                rows.append((*key, content, [x for x, same in texts.items() if same], [x for x, same in texts.items() if not same]))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             names=["host", "layout", "content", "same", "other"])

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    voted = pages.join(common, "host").join(own, ["host", "layout"], "left").select(
        "host", F.when(F.col("examples").isNotNull(), F.col("layout")).alias("layout"), "html",
        F.coalesce("examples", "common").alias("examples")).mapInArrow(
        votes, "host string, layout bigint, content bigint, same array<bigint>, other array<bigint>").groupBy(
        "host", "layout", "content").agg(F.min(F.struct("same", "other")).alias("texts"))
    each = lambda name, same: F.transform(f"texts.{name}", lambda x: F.struct(x.alias("text"), F.lit(same).alias("same")))
    counted = voted.select("host", "layout", F.explode(F.concat(each("same", 1), each("other", 0))).alias("x")).groupBy(
        "host", "layout", "x.text").agg(F.count("*").alias("seen"), F.sum("x.same").alias("same"))
    return counted.where((F.col("seen") >= MIN_PAGES) & (F.col("same") >= TEMPLATE_SHARE * F.col("seen"))).groupBy(
        "host").agg(F.collect_set("text").alias("template"))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page of pages (page_id, url, html).

    Blocks are joined by an empty line. Pages without html have an empty text;
    pages without a url share no template; repeated rows stay.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    templates = stored(host_templates(pages.where("host != ''")), "templates")

    def extract(texts: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([article_text(text, set(template or ())) for text, template in
                         zip(texts.to_pylist(), templates.to_pylist(), strict=True)], pa.string())

    return pages.join(templates, "host", "left").select("page_id", "url", F.arrow_udf(extract, "string")(
        "html", "template").alias("text"))


def page_articles(spark, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
