"""Benchmark decontamination with a generalised suffix automaton.

All test items go into one automaton over word ids.  Document words are then
streamed through it: at every word the automaton knows the longest stretch of
words, ending there, that occurs in some item.  A stretch of ``window`` words
marks those words as leaked.

Words are lower-cased (A-Z) runs of digits, letters a-z and non-ASCII
characters.  A text that is null or has no such word matches nothing; an item
shorter than the window counts as one window of its own length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.session import stage_table

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Words of test items in one automaton (about 25 MB on each executor).  A
# larger benchmark is matched block after block.
BLOCK_WORDS = 50_000

MATCH_TYPE = "struct<n_words:long,spans:array<struct<first:long,last:long,start:int,end:int>>,items:array<string>>"


class SuffixAutomaton:
    """Every substring of the added sequences, with the windows that end in each state."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.windows: dict[int, list[tuple[int, str]]] = {}
        self.outer: dict[int, int] = {}

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """A copy of q for the shorter strings that reach it from p."""
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p != -1 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            p, q = last, self.next[last].get(word)
            if q is not None:
                last = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
                continue
            last = self._state(self.length[p] + 1, {}, 0)
            while p != -1 and word not in self.next[p]:
                self.next[p][word] = last
                p = self.link[p]
            if p != -1:
                q = self.next[p][word]
                self.link[last] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)

    def mark(self, words: list[int], window: int, item: str) -> None:
        """Note the item on the state of each of its windows; call after every add."""
        size, state = min(window, len(words)), 0
        for i, word in enumerate(words):
            state = self.next[state][word]
            if i + 1 >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                found = self.windows.setdefault(state, [])
                if (size, item) not in found:
                    found.append((size, item))

    def close(self) -> None:
        """Point every state to the nearest state of shorter suffixes that has windows."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.outer[state] = up if up in self.windows else self.outer.get(up, -1)

    def matches(self, words: list[int], start: int) -> Iterator[tuple[int, int, str]]:
        """(first word, last word, item) of every window found; words are numbered from start."""
        follow, link, length, windows, outer = self.next, self.link, self.length, self.windows, self.outer
        state = matched = 0
        for at, word in enumerate(words, start):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            state = follow[state].get(word, 0)
            matched = matched + 1 if state else 0
            hit = state if state in windows else outer.get(state, -1)
            while hit != -1:
                for size, item in windows[hit]:
                    if size <= matched:
                        yield at - size + 1, at, item
                hit = outer[hit]


class ItemIndex:
    """The automaton of a block of test items, and the ids of their words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.ids: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        self.shortest = min([window, *(len(words) for _, words in items)])
        coded = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items]
        for _, words in coded:
            self.automaton.add(words)
        for item, words in coded:
            self.automaton.mark(words, window, item)
        self.automaton.close()

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of leaked words, last word included, and the items they come from."""
        ids = np.fromiter(map(self.ids.get, words, [-1] * len(words)), np.int64, len(words))
        # Only a run of item words as long as the shortest window can hold one.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            for first, last, item in self.automaton.matches(ids[start:end].tolist(), start):
                items.add(item)
                spans.append((first, last))
        return merge_spans(spans), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that touch or overlap."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
    for item, content in rows.toLocalIterator():
        words = WORD.findall(bytes(content or b"").lower())
        if words:
            block.append((item or "", words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = 10, block_words: int = BLOCK_WORDS,
               result: str = "leaks") -> DataFrame:
    """Add a struct column: number of words, spans of leaked words, and ids of the items.

    A span has its first and last word, and its characters from ``start`` to
    ``end``, end exclusive; words and characters are counted from 0.

    Every row and column of ``docs`` is kept; a column named like ``result`` is
    replaced.  Null texts have zero words.  Items with a null id are reported
    under the empty id, repeated ids once.  The items pass through the driver
    one block at a time, so a benchmark of any size fits; with several blocks
    the documents are staged between them.
    """
    sc = docs.sparkSession.sparkContext
    found = docs.withColumn(result, F.lit(None).cast(MATCH_TYPE))
    blocks = 0
    for block in _blocks(items, item_id, item_text, block_words):
        if blocks:
            found = stage_table(found, "leaks")
        blocks += 1
        found = found.withColumn(result, _matcher(sc.broadcast(ItemIndex(block, window)))(
            F.col(text).cast("binary"), F.col(result)))
    if not blocks:
        found = found.withColumn(result, _matcher(None)(F.col(text).cast("binary"), F.col(result)))
    return found


def _matcher(index):
    @F.pandas_udf(MATCH_TYPE)
    def match(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for content, spans, items in zip(texts, earlier["spans"], earlier["items"]):
            content = (content or b"").lower()
            words = WORD.findall(content)
            new, ids = index.value.search(words) if index is not None else ([], set())
            if spans is not None and len(spans):
                new = merge_spans(new + [(s["first"], s["last"]) for s in spans])
                ids.update(items)
            places = [m.span() for m in WORD.finditer(content)] if new else []
            rows.append((len(words), [
                {"first": a, "last": b, "start": len(content[:places[a][0]].decode("utf-8", "replace")),
                 "end": len(content[:places[b][1]].decode("utf-8", "replace"))} for a, b in new], sorted(ids)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return match


def leaked_words(leaks: Column) -> Column:
    """Number of words inside the spans of a ``find_leaks`` column."""
    return F.aggregate(leaks["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def _without_spans(text: Column, spans: Column) -> Column:
    """The text between the spans, which are in order and apart."""
    before = F.transform(spans, lambda s, i: F.substring(
        text, F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)) + 1,
        s["start"] - F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))))
    return F.concat(F.array_join(before, ""), F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text)))


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = 0.5,
                 **options) -> DataFrame:
    """Cut leaked passages out of the texts; drop documents that are mostly leaked.

    A document goes when more than ``max_coverage`` of its words are leaked.
    Other rows keep all their columns, and a text without leaks stays as it is.
    """
    mark = "_leaks"
    found = find_leaks(docs, items, text=text, result=mark, **options)
    leaked = leaked_words(F.col(mark))
    return (found.where(leaked <= max_coverage * F.col(f"{mark}.n_words"))
            .withColumn(text, F.when(leaked > 0, _without_spans(F.col(text), F.col(f"{mark}.spans")))
                        .otherwise(F.col(text)))
            .drop(mark))
