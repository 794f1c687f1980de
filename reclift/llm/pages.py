"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their DOM trees are aligned with a
reference page of the host by simple tree matching. A node whose text is the
same on every page belongs to the template and goes; nodes that vary are slots
for content. An article is content even where pages repeat it, as copies and
standing passages do. Of what is left, a page's text is its article or, where
none is marked, all of it. Menus, headers, footers, sidebars, notices, adverts,
forms and comments that vary are left out by their elements and the names of
containers, but not what they enclose of the main text: a body, or an element
around an article, is never taken for one of them.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.tables import slices, stored

#: What follows the name of a tag. A quote opens a value only after an equals sign; like
#: a tag, one that is never closed runs to the end of the page, so no text is read twice.
_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe)\b{_REST}(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({_REST})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"(?:^|[\s\"'])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

#: Elements that never hold main text.
LEFT_OUT = frozenset("head nav footer aside form button select option menu dialog object canvas audio video svg".split())
#: Words in class, id or role names that mark parts around the main text.
AROUND = frozenset(
    "ad ads advert adverts advertisement adverting sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice alert popup modal overlay newsletter "
    "subscribe signup login comment comments respond replies disqus footer masthead share sharing social related "
    "recommended widget toolbar pagination pager search complementary contentinfo skip".split())
#: Words that may stand beside those in a name (``comment-list``) without giving it another meaning.
PLAIN = frozenset("area bar block bottom box btn button buttons container content footer form header inner item items left links "
                  "list main panel post right section site slot top unit wrap wrapper".split())
#: Elements whose names are judged: those that hold whole parts of a page.
CONTAINERS = frozenset("div section ul ol dl table article header details figure".split())
#: Levels of elements that are aligned with the host's template; deeper ones belong to what holds them.
ALIGNED_LEVELS = 60
#: Elements that are beside the main text even if they hold articles, such as teasers.
BESIDE = frozenset("nav aside footer".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends open elements of its group, as the end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
KEPT_OPEN = frozenset("ul ol dl table div section article main body blockquote".split())


@dataclass
class Node:
    tag: str
    around: bool = False
    parts: list = field(default_factory=list)

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def is_around(tag: str, attributes: str) -> bool:
    """Whether an element is beside the main text by its own kind, its names or because it is hidden.

    A class or role counts if all its words do, so ``social-share`` does and
    ``related-work`` does not. Ids are often made from headings, so only those of
    one word count, and only on plain ``div`` elements.
    """
    if tag in LEFT_OUT or HIDDEN.search(attributes):
        return True
    if tag not in CONTAINERS:
        return False
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = [w for w in re.split(r"[\W_]+|\d+", name) if w]
            if kind.lower() == "id" and (tag != "div" or len(words) != 1):
                continue
            if not AROUND.isdisjoint(words) and all(w in AROUND or w in PLAIN for w in words):
                return True
    return False


def parse(page: str) -> Node:
    """DOM tree of a page; unclosed and stray tags are tolerated."""
    root = Node("html")
    stack, at, opened = [root], 0, Counter()

    def close(depth: int) -> None:
        opened.subtract(n.tag for n in stack[depth:])
        del stack[depth:]

    for match in TOKEN.finditer(page):
        if match.start() > at:
            stack[-1].parts.append(page[at:match.start()])
        at = match.end()
        tag = match[3]
        if not tag:
            continue
        tag = tag.lower()
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
            continue
        if tag == "html":
            continue
        if tag not in INLINE and any(opened[t] for t in ("p", *ENDS.get(tag, ()))):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p" or stack[depth].tag in ENDS.get(tag, ()):
                    close(depth)
                    if tag not in ENDS:
                        break
                elif depth < len(stack) and stack[depth].tag in KEPT_OPEN:
                    break
        node = Node(tag, tag != "body" and is_around(tag, match[4]))
        if tag == "header" and not opened["article"] and not opened["main"]:
            node.around = True
        # An article inside another one is a comment or a teaser, and what holds it stays as it is.
        if tag in ("article", "main") and not opened["article"]:
            for outer in stack:
                outer.around = outer.tag in BESIDE
        stack[-1].parts.append(node)
        if tag not in EMPTY and not match[4].endswith("/"):
            stack.append(node)
            opened[tag] += 1
    if at < len(page):
        stack[-1].parts.append(page[at:])
    return root


def blocks(node: Node, dropped: frozenset[int] = frozenset()) -> list[str]:
    """Texts of the blocks below ``node`` in page order."""
    out, line = [], []

    def close():
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            out.append(text)
        line.clear()

    stack: list = [node]
    while stack:
        item = stack.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif not (item.around and item is not node) and id(item) not in dropped:
            if item.tag in INLINE:
                stack.extend(reversed(item.parts))
            else:
                close()
                stack.append(None)
                stack.extend(reversed(item.parts))
    close()
    return out


def outline(node: Node, levels: int = ALIGNED_LEVELS) -> tuple:
    """Shape of the upper ``levels`` of a tree of blocks as nested tuples, equal neighbours once."""
    shapes: list[tuple] = []
    for child in node.children() if levels else ():
        if child.tag not in INLINE:
            shape = outline(child, levels - 1)
            if not shapes or shapes[-1] != shape:
                shapes.append(shape)
    return (node.tag, node.around, tuple(shapes))


@functools.lru_cache(maxsize=4096)
def match(a: tuple, b: tuple) -> tuple[int, tuple]:
    """Simple tree matching: size of the largest order-preserving match of two outlines, and the pairs of children."""
    if a[:2] != b[:2]:
        return 0, ()
    m, n = len(a[2]), len(b[2])
    best = [[0] * (n + 1) for _ in range(m + 1)]
    for i in range(m):
        for j in range(n):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + match(a[2][i], b[2][j])[0])
    pairs, i, j = [], m, n
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[m][n] + 1, tuple(reversed(pairs))


def slots(node: Node, shape: tuple, reference: tuple, path: str = "",
          levels: int = ALIGNED_LEVELS - 1) -> Iterator[tuple[str, Node]]:
    """Places of the reference outline with the nodes of a page that align with them."""
    partner = dict(match(shape, reference)[1])
    at, last = -1, None
    for child in node.children() if partner else ():
        if child.tag in INLINE:
            continue
        own = outline(child, levels)
        if own != last:
            at, last = at + 1, own
        if at in partner:
            place = f"{path}/{partner[at]}"
            yield place, child
            if child.tag not in ("article", "main"):
                yield from slots(child, own, reference[2][partner[at]], place, levels - 1)


@functools.lru_cache(maxsize=64)
def reference_outline(reference: str) -> tuple:
    return outline(parse(reference))


def main_text(page: str | None, reference: str | None = None, template: Iterable[str] = ()) -> str:
    """Main text of a page, its blocks joined by line breaks.

    ``template`` names the places of the host's ``reference`` page that are the
    same on all its pages.
    """
    if not page:
        return ""
    root = parse(page)
    constant = set(template)
    dropped = frozenset(id(node) for place, node in slots(root, outline(root), reference_outline(reference))
                        if place in constant) if reference and constant else frozenset()
    articles, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag in ("article", "main"):
            articles.append(node)
        elif not node.around and id(node) not in dropped:
            stack.extend(reversed(node.children()))
    if articles:
        return "\n".join(text for node in articles for text in blocks(node))
    # On a host whose pages are all copies nothing varies, and nothing is template.
    return "\n".join(blocks(root, dropped) or blocks(root))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Null and empty pages have an empty text. A null or odd url is a host of its
    own. Hosts with one page have no template. Rows that repeat a page_id are
    extracted each; other columns are neither read nor returned.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/]*:?//([^/?#]*)", 1)), F.lit(""))
    placed = pages.select("page_id", "url", "html", host.alias("host"))
    filled = placed.where("html <> ''")
    references = stored(filled.groupBy("host").agg(F.min_by("html", F.struct("page_id", "html")).alias("reference"))
                        .withColumnRenamed("host", "of"), "reference-pages")

    def holds_article(node: Node) -> bool:
        found = [node]
        while found:
            node = found.pop()
            if node.tag in ("article", "main"):
                return True
            found += node.children()
        return False

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            out = []
            for name, page, reference in zip(*(batch.column(i).to_pylist() for i in range(3))):
                root, sums = parse(page), {}
                for place, node in slots(root, outline(root), reference_outline(reference)):
                    if not holds_article(node):
                        text = "\n".join(blocks(node)).encode("utf-8", "replace")
                        sums[place] = zlib.crc32(text, sums.get(place, 0))
                out += [(name, place, number) for place, number in sums.items()]
            names, places, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(places, pa.string()),
                                              pa.array(texts, pa.int64())], names=["host", "place", "sum"])

    constant = (filled.join(references, F.col("host") == F.col("of")).select("host", "html", "reference")
                .mapInArrow(align, "host string, place string, sum long").groupBy("host", "place")
                .agg(F.count("*").alias("n"), F.min("sum").alias("low"), F.max("sum").alias("high"))
                .where("n > 1 and low = high").groupBy("host").agg(F.collect_list("place").alias("template"))
                .withColumnRenamed("host", "on"))
    wrappers = stored(references.join(constant, F.col("of") == F.col("on"), "left").select("of", "reference", "template"),
                      "wrappers")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            columns = [batch.column(i).to_pylist() for i in range(2, 5)]
            texts = [main_text(page, reference, template or ()) for page, reference, template in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (placed.join(wrappers, F.col("host") == F.col("of"), "left")
            .select("page_id", "url", "html", "reference", "template")
            .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long"))
