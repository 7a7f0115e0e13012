"""Main text of web pages by wrapper induction.

Pages of one host with the same layout share a wrapper.  Some pages of each layout are
reduced to skeletons (elements, and a hash of their text) and aligned by simple tree
matching.  Elements whose text is the same there, and on nearly all other pages of the
layout, are template; the element that holds most of the varying text is the content
slot.  Every page of the layout is then read from that slot.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
comments are never content.  Most are known by their element.  Class names tell the others
only where they say nothing else: ``related`` and ``site-header`` do, ``related-work``
and ``article-header`` don't.
"""

from __future__ import annotations

import html
import itertools
import json
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.session import stage_table

# Pages of a layout that are aligned, those with the smallest hashes, and the share of all
# its pages that must hold what is the same on these.
EXAMPLES = 5
TEMPLATE_SHARE = 0.9

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S)
MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title template noscript iframe svg".split())
INLINE = frozenset(("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span"
                    " strike strong sub sup time tt u var wbr br img").split())
# Opening one of these ends an open paragraph; the others end an open element of their own kind.
ENDS_PARAGRAPH = frozenset(("address article aside blockquote center details dialog dir div dl fieldset figure footer form"
                            " h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul").split())
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
HOLDS_SIBLINGS = frozenset("ul ol menu dl table select".split())
SECTIONS = frozenset("html body main article section div form center table tbody tr td".split())
HEADINGS = frozenset("h1 h2 h3".split())
TEMPLATE_TAGS = frozenset("div section figure".split())

NOT_CONTENT = frozenset("head nav aside footer form button select input dialog menu".split()) | RAW
# Class names made of these words and of PLACES alone are not content.
NOT_CONTENT_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb"
    " breadcrumbs sidebar header masthead footer cookie cookies consent gdpr notice notices popup modal overlay newsletter"
    " subscribe signup login share sharing social related recommended comment comments respond disqus search toolbar"
    " pagination complementary contentinfo".split())
PLACES = frozenset(("area bar bottom box block buttons container form global inner item items left links list main outer"
                    " page panel right section site slot top unit user widget wrap wrapper").split())
# These say it whatever else the name holds.
ALWAYS_MARKS = frozenset("advertisement advertising breadcrumbs comments cookie disqus navbar newsletter sidebar".split())


def names_boilerplate(marks: str) -> bool:
    """Whether a class name, id or role stands for something that is not content."""
    for mark in marks.split():
        words = set(filter(None, re.split("[_-]+", mark)))
        if words & ALWAYS_MARKS or words & NOT_CONTENT_MARKS and words <= NOT_CONTENT_MARKS | PLACES:
            return True
    return False


@dataclass(slots=True)
class Element:
    tag: str
    marks: str = ""
    children: list["Element | str"] = field(default_factory=list)

    def is_content(self, within_article: bool) -> bool:
        if self.tag in ("html", "body", "article", "main"):
            return True
        if self.tag == "form" or self.tag not in NOT_CONTENT and self.marks and names_boilerplate(self.marks):
            # Some pages stand in a form, or in a box named after its header, as a whole.
            return self.holds_article()
        return self.tag not in NOT_CONTENT and (self.tag != "header" or within_article)

    def holds_article(self) -> bool:
        todo = [self]
        while todo:
            for child in todo.pop().children:
                if isinstance(child, Element):
                    if child.tag in ("article", "main"):
                        return True
                    todo.append(child)
        return False


def parse(page: str) -> Element:
    """Element tree of a page; missing and stray end tags are mended as browsers do."""
    root = Element("html")
    stack = [root]
    at = 0
    while found := MARKUP.search(page, at):
        if found.start() > at:
            stack[-1].children.append(page[at:found.start()])
        at = found.end()
        closing, tag, rest = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag or tag.lower() == "html":
            continue
        tag = tag.lower()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        _end_open(stack, tag)
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(rest)).lower() if "=" in rest else ""
        element = Element(tag, marks)
        stack[-1].children.append(element)
        if tag in RAW and not rest.endswith("/"):
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not rest.endswith("/"):
            stack.append(element)
    if at < len(page):
        stack[-1].children.append(page[at:])
    return root


def _end_open(stack: list[Element], tag: str) -> None:
    if tag in ENDS_PARAGRAPH:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == "p":
                del stack[i:]
                break
            if stack[i].tag not in INLINE:
                break
    ends = SIBLINGS.get(tag, ())
    if ends:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                del stack[i:]
                if tag != "tr":
                    break
            elif stack[i].tag in HOLDS_SIBLINGS:
                break


def text_blocks(slot: Element, template: frozenset[str], within_article: bool) -> list[str]:
    """Text of each block under the slot, in page order, with single spaces."""
    blocks: list[str] = []
    line: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append(text)
        line.clear()

    todo: list[Element | str | None] = [slot]
    while todo:
        node = todo.pop()
        if node is None:
            close()
        elif isinstance(node, str):
            line.append(node)
        elif node is slot or node.is_content(within_article) and not (
                template and node.tag not in INLINE and _own_mark(node) in template):
            if node.tag == "br":
                line.append(" ")
            elif node.tag in INLINE:
                todo += reversed(node.children)
            else:
                close()
                todo += [None, *reversed(node.children)]
    close()
    return blocks


def _own_text(node: Element) -> str:
    """Text of an element and its inline children."""
    parts, todo = [], list(reversed(node.children))
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            parts.append(child)
        elif child.tag in INLINE:
            todo += reversed(child.children)
    return " ".join("".join(parts).split())


def _own_mark(node: Element) -> str:
    return f"{node.tag}.{node.marks}:{zlib.crc32(_own_text(node).encode('utf-8', 'replace'))}"


# A skeleton lists a page's elements in page order, each as [name, text hash, text length, end].
# The name is the tag and its marks; the elements below one stand between it and its end.
Skeleton = list


def skeleton(page: Element) -> Skeleton:
    """The page's content as names, text hashes and lengths."""
    found: Skeleton = []
    todo: list[tuple[Element | int, bool]] = [(page, False)]
    while todo:
        node, within_article = todo.pop()
        if isinstance(node, int):
            found[node][3] = len(found)
            continue
        within_article = within_article or node.tag in ("article", "main")
        text = _own_text(node)
        todo.append((len(found), within_article))
        found.append([f"{node.tag}.{node.marks}", zlib.crc32(text.encode("utf-8", "replace")), len(text), 0])
        todo += [(c, within_article) for c in reversed(node.children)
                 if isinstance(c, Element) and c.tag not in INLINE and c.is_content(within_article)]
    return found


def _tag(node: list) -> str:
    return node[0].split(".")[0]


def _below(page: Skeleton) -> list[list[int]]:
    """Places of the children of each element."""
    below: list[list[int]] = [[] for _ in page]
    open_: list[int] = []
    for at in range(len(page)):
        while open_ and page[open_[-1]][3] <= at:
            open_.pop()
        if open_:
            below[open_[-1]].append(at)
        open_.append(at)
    return below


def layout(page: Skeleton) -> int:
    """Hash of the names of a page's sections, without those inside its article."""
    names, at = set(), 0
    while at < len(page):
        tag = _tag(page[at])
        if tag in SECTIONS:
            names.add(page[at][0])
        at = page[at][3] if tag == "article" else at + 1
    return zlib.crc32("\n".join(sorted(names)).encode("utf-8", "replace"))


def template_marks(page: Skeleton) -> list[str]:
    """The boxes of a page that could be template, with their text's hash."""
    return sorted({f"{node[0]}:{node[1]}" for node in page if node[2] and _tag(node) in TEMPLATE_TAGS})


def _shapes(page: Skeleton, below: list[list[int]], known: dict[tuple, int]) -> list[int]:
    """A number for the names of each element and all below it, greater than those of its children."""
    shapes = [0] * len(page)
    for at in reversed(range(len(page))):
        shapes[at] = known.setdefault((page[at][0], *[shapes[c] for c in below[at]]), len(known))
    return shapes


def match_trees(one: Skeleton, other: Skeleton) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: size and pairs (places) of the largest order-preserving match of equal names.

    How well two elements match depends on their shapes alone, so each pair of shapes is
    measured once.  Of the table that aligns their children, only some rows are kept; the
    others are worked out again when the pairs are read from it.
    """
    if one[0][0] != other[0][0]:
        return 0, []
    known: dict[tuple, int] = {}
    left_below, right_below = _below(one), _below(other)
    left, right = _shapes(one, left_below, known), _shapes(other, right_below, known)
    parts = list(known)
    whole: list[int] = []
    for part in parts:
        whole.append(1 + sum(whole[c] for c in part[1:]))
    sizes: dict[tuple[int, int], int] = {}

    def size(a: int, b: int) -> int:
        if a == b:
            return whole[a]
        return sizes.get((a, b), 1) if parts[a][0] == parts[b][0] else 0

    def rows(a: int, b: int, start: int, row: np.ndarray) -> Iterator[np.ndarray]:
        """Best sizes for the first children of ``a``, from ``start`` on, and each number of children of ``b``."""
        kinds, kind = np.unique(parts[b][1:], return_inverse=True)
        for child in parts[a][1 + start:]:
            sizes_here = np.array([size(child, k) for k in kinds.tolist()])[kind]
            row = np.maximum.accumulate(np.maximum(row, np.append(0, row[:-1] + sizes_here)))
            yield row

    def aligned(a: int, b: int) -> Iterator[tuple[int, int]]:
        i, j = len(parts[a]) - 1, len(parts[b]) - 1
        step = math.isqrt(i) + 1
        first = np.zeros(j + 1, np.int64)
        kept = [first, *itertools.islice(rows(a, b, 0, first), step - 1, None, step)]
        start, block = i, []
        while i and j:
            if i <= start:
                start = (i - 1) // step * step
                row = kept[start // step]
                block = [row, *itertools.islice(rows(a, b, start, row), step)]
            above, here = block[i - start - 1], block[i - start]
            if here[j] == above[j]:
                i -= 1
            elif here[j] == here[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield i, j

    needed: set[tuple[int, int]] = set()
    todo = [(left[0], right[0])]
    while todo:
        a, b = todo.pop()
        if a != b and (a, b) not in needed and parts[a][0] == parts[b][0] and len(parts[a]) > 1 < len(parts[b]):
            needed.add((a, b))
            todo += itertools.product(set(parts[a][1:]), set(parts[b][1:]))
    for a, b in sorted(needed):
        row = np.zeros(len(parts[b]), np.int64)
        for row in rows(a, b, 0, row):
            pass
        sizes[a, b] = 1 + int(row[-1])

    pairs, places = [], [(0, 0)]
    while places:
        i, j = places.pop()
        if left[i] == right[j]:
            pairs += zip(range(i, one[i][3]), range(j, other[j][3]))
        else:
            pairs.append((i, j))
            if left_below[i] and right_below[j]:
                places += [(left_below[i][k], right_below[j][m]) for k, m in aligned(left[i], right[j])]
    return size(left[0], right[0]), pairs


def induce(examples: list[Skeleton]) -> tuple[list[str], list[str]]:
    """Path of names to the content slot, and the marks of template elements.

    Text outside paragraphs, lists and headings that is the same on every page
    is template, if at least three different pages agree.
    """
    first = examples[0]
    same = [0] * len(first)
    for other in examples[1:]:
        for a, b in match_trees(first, other)[1]:
            same[a] += first[a][1] == other[b][1]
    pages = len({json.dumps(e) for e in examples})
    constant = [pages >= 3 and n == len(examples) - 1 for n in same]

    below = _below(first)
    varying = [0 if fixed else node[2] for fixed, node in zip(constant, first)]
    holds_article = [_tag(node) in ("article", "main") for node in first]
    for at in reversed(range(len(first))):
        varying[at] += sum(varying[c] for c in below[at])
        holds_article[at] = holds_article[at] or any(holds_article[c] for c in below[at])

    path, node = [], 0
    while _tag(first[node]) not in ("article", "main") and not any(
            _tag(first[c]) in HEADINGS and first[c][2] for c in below[node]):
        inner = [c for c in below[node] if _tag(first[c]) in SECTIONS]
        largest = max(inner, key=lambda c: (holds_article[c], varying[c]), default=None)
        if largest is None or _tag(first[largest]) != "body" and not holds_article[largest] and (
                2 * varying[largest] <= varying[node]):
            break
        node = largest
        path.append(first[node][0])
    template = [f"{part[0]}:{part[1]}" for fixed, part in zip(constant[node:first[node][3]], first[node:first[node][3]])
                if fixed and part[2] and _tag(part) in TEMPLATE_TAGS]
    return path, template


def main_text(page: str | None, wrappers: dict[int, tuple[list[str], list[str]]] | None = None) -> str:
    """Text of a page's content slot, blocks joined by an empty line.

    ``wrappers`` has the path and template marks of each layout of the page's host.  A
    page of another layout, or without its slot, is its own example.
    """
    root = parse(page or "")
    own = skeleton(root)
    path, template = (wrappers or {}).get(layout(own), (None, ()))
    slot = _follow(root, path) if path is not None else None
    if slot is None:
        slot = _follow(root, induce([own])[0]) or [root]
    within = any(node.tag in ("article", "main") for node in slot)
    return "\n\n".join(text_blocks(slot[-1], frozenset(template), within))


def _follow(root: Element, path: list[str]) -> list[Element] | None:
    """Elements along a path of names; the last name may stand for one element only."""
    nodes = [root]
    for name in path:
        found = [c for c in nodes[-1].children if isinstance(c, Element) and f"{c.tag}.{c.marks}" == name]
        if not found:
            return None
        nodes.append(found[0] if len(found) == 1 else Element("div", "", found))
        if len(found) > 1:
            break
    return nodes


OUTLINE = T.StructType([T.StructField("layout", T.LongType()), T.StructField("skeleton", T.StringType()),
                        T.StructField("marks", T.ArrayType(T.StringType()))])


@F.pandas_udf(OUTLINE)
def _outline(pages: pd.Series) -> pd.DataFrame:
    outlines = [skeleton(parse(p or "")) for p in pages]
    return pd.DataFrame({"layout": [layout(o) for o in outlines],
                         "skeleton": [json.dumps(o, separators=(",", ":")) for o in outlines],
                         "marks": [template_marks(o) for o in outlines]})


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(_host, _wrappers): layout, slot path and template marks of each host's layouts.

    ``pages`` has a ``_host`` and a ``page``.  Layouts of one page are left out, since such a
    page is its own example.
    """
    outlines = stage_table(pages.select("_host", F.xxhash64("page").alias("order"), _outline("page").alias("o"))
                           .select("_host", "order", "o.*"), "outlines")
    key = ["_host", "layout"]
    # Only page hashes are ranked, so a host of any size costs a few rows per task.
    few = Window.partitionBy(*key).orderBy("order")
    examples = (outlines.select(*key, "order", "skeleton").withColumn("rank", F.row_number().over(few))
                .where(F.col("rank") <= EXAMPLES).groupBy(*key).agg(F.sort_array(F.collect_set("skeleton")).alias("examples")))
    sizes = outlines.groupBy(*key).agg(F.count(F.lit(1)).alias("pages")).where("pages > 1")
    # A mark that is on nearly every page is on most single ones too, so few are collected.
    common = (outlines.select(*key, F.explode("marks").alias("mark")).groupBy(*key, "mark")
              .agg(F.count(F.lit(1)).alias("n")).join(sizes, key).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
              .groupBy(*key).agg(F.collect_list("mark").alias("common")))

    def wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [induce([json.loads(e) for e in examples]) for examples in batch["examples"]]
            marks = [[] if c is None else sorted(set(c) & set(f[1])) for c, f in zip(batch["common"], found)]
            yield pd.DataFrame({"_host": batch["_host"], "layout": batch["layout"],
                                "path": [f[0] for f in found], "template": marks})

    learnt = examples.join(sizes, key).join(common, key, "left").select(*key, "examples", "common").mapInPandas(
        wrappers, "_host string, layout long, path array<string>, template array<string>")
    return learnt.groupBy("_host").agg(F.collect_list(F.struct("layout", "path", "template")).alias("_wrappers"))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", result: str = "main_text") -> DataFrame:
    """Add the main text of every page, empty where there is none.

    All rows and columns stay; a column named like ``result`` is replaced.  A
    null page is empty.  Pages without a host in their URL stand alone.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    hosts = pages.select(host.alias("_host"), F.col(page).alias("page")).where("_host != ''")
    # Staged, its size is known before the join, so that pages need not move while it is small.
    learnt = stage_table(learn_wrappers(hosts), "wrappers")

    @F.pandas_udf(T.StringType())
    def read(content: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series([main_text(text, None if known is None else {w["layout"]: (w["path"], w["template"]) for w in known})
                          for text, known in zip(content, wrappers)], dtype=object)

    return (pages.withColumn("_host", host).join(learnt, "_host", "left")
            .withColumn(result, read(F.col(page), "_wrappers"))
            .select(*dict.fromkeys([*pages.columns, result])))
