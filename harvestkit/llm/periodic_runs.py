"""Finds stretches of words that repeat with a fixed period, and writes each period once.

Every such run holds a Lyndon word that is the longest one from its first word
on, under one of two opposite word orders.  Both orders are read off a suffix
tree of the text.  How far a candidate's period reaches right and left are two
longest-common-extension queries, on the tree of the text and on that of its
reversal.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of non-negative numbers, for common extensions."""

    def __init__(self, symbols: list[int]) -> None:
        self.text = [*symbols, -1]
        self._build()
        self._tour()

    def _build(self) -> None:
        text, end = self.text, len(self.text)
        start, stop, link = [0], [0], [0]
        children: list[dict[int, int] | None] = [{}]

        def add(first: int, last: int, kids: dict[int, int] | None) -> int:
            start.append(first)
            stop.append(last)
            link.append(0)
            children.append(kids)
            return len(start) - 1

        node = edge = matched = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not matched:
                    edge = i
                kids = children[node]
                child = kids.get(text[edge])
                if child is None:
                    kids[text[edge]] = add(i, end, None)
                    link[unlinked], unlinked = node, 0
                else:
                    size = stop[child] - start[child]
                    if matched >= size:
                        node, edge, matched = child, edge + size, matched - size
                        continue
                    middle = start[child] + matched
                    if text[middle] == symbol:
                        link[unlinked] = node
                        matched += 1
                        break
                    split = add(start[child], middle, {text[middle]: child, symbol: add(i, end, None)})
                    kids[text[edge]] = split
                    start[child] = middle
                    link[unlinked], unlinked = split, split
                waiting -= 1
                if node:
                    node = link[node]
                elif matched:
                    matched -= 1
                    edge = i - waiting + 1
        self._start, self._stop, self._children = start, stop, children

    def _tour(self) -> None:
        """Visits the leaves in order, and between two leaves their lowest common ancestor."""
        start, stop, children, end = self._start, self._stop, self._children, len(self.text)
        leaves, between = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, above = stack.pop()
            kids = children[node]
            if kids is None:
                leaves.append(end - depth)
                between.append(above)
                continue
            order = sorted(kids, reverse=True)
            for symbol in order[:-1]:
                child = kids[symbol]
                stack.append((child, depth + stop[child] - start[child], depth))
            child = kids[order[-1]]
            stack.append((child, depth + stop[child] - start[child], above))
        del self._start, self._stop, self._children
        self.rank = np.empty(end, np.int64)
        self.rank[leaves] = np.arange(end)
        self._lowest = [np.array(between, np.int32)]
        width = 1
        while 2 * width <= end:
            level = self._lowest[-1]
            self._lowest.append(np.minimum(level[:-width], level[width:]))
            width *= 2

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from positions ``a`` and ``b`` on, ``a`` and ``b`` differing."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self._lowest[k]
            found[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return found


def _lyndon_periods(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest Lyndon word at each position, under both orders."""
    starts, sizes = [], []
    for order in (rank.tolist(), (-rank).tolist()):
        open_: list[int] = []
        for i, r in enumerate(order):
            while open_ and order[open_[-1]] > r:
                j = open_.pop()
                starts.append(j)
                sizes.append(i - j)
            open_.append(i)
    return np.array(starts, np.int64), np.array(sizes, np.int64)


def runs_within(symbols: list[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """(start, length, period) of every longest stretch with a smallest period that is
    repeated ``min_repeats`` times or more and has ``min_words`` symbols or more."""
    n = len(symbols)
    if n < min_words:
        return []
    tree = SuffixTree(symbols)
    start, period = _lyndon_periods(tree.rank)
    some = (start + period < n) & (period * min_repeats <= n)
    start, period = start[some], period[some]
    right = tree.extension(start, start + period)
    # The first such word of a run starts within its first period.
    some = right >= period * (min_repeats - 2)
    start, period, right = start[some], period[some], right[some]
    if not len(start):
        return []
    back = SuffixTree(symbols[::-1])
    left = np.zeros(len(start), np.int64)
    inner = start > 0
    left[inner] = back.extension(n - start[inner], n - start[inner] - period[inner])
    length = left + period + right
    long = length >= np.maximum(min_words, min_repeats * period)
    found = np.unique(np.stack([start - left, period, length], 1)[long], axis=0)
    return [(s, size, p) for s, p, size in found.tolist()]


def repeated_stretches(symbols: np.ndarray, gram: int) -> list[tuple[int, int]]:
    """Start and end of the stretches covered by sequences of ``gram`` symbols that occur twice."""
    if len(symbols) <= gram:
        return []
    hashes = (symbols.astype(np.uint64) + np.uint64(1)) * _ODD
    hashes ^= hashes >> np.uint64(29)
    total = np.zeros(len(symbols) - gram + 1, np.uint64)
    for k in range(gram):
        total = total * _ODD + hashes[k : k + len(total)]
    order = np.argsort(total, kind="stable")
    same = total[order[1:]] == total[order[:-1]]
    if not same.any():
        return []
    edges = np.zeros(len(symbols) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    edges[twice] += 1
    edges[twice + gram] -= 1
    covered = np.diff(np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8)]))
    return list(zip(np.flatnonzero(covered == 1).tolist(), np.flatnonzero(covered == -1).tolist()))


def periodic_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs of a text's words, by start, then period.

    All but the last period of a run recurs one period on, which is at least
    ``gram`` words.  Stretches without such repeats hold no run and get no tree.
    """
    numbers: dict = {}
    symbols = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    gram = min_words - min_words // min_repeats
    return [
        (low + start, length, period)
        for low, high in repeated_stretches(symbols, gram)
        for start, length, period in runs_within(symbols[low:high].tolist(), min_words, min_repeats)
    ]


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(edges)) if not n]


def _described(text: str) -> tuple[int, list[dict], dict | None, str]:
    words = text.encode("utf-8", "surrogatepass").split()
    runs = periodic_runs(words)
    rows = [dict(zip(("start", "length", "period"), r)) for r in runs]
    strongest = max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
    return len(words), rows, strongest, b" ".join(collapsed(words, runs)).decode("utf-8", "surrogatepass")


RUN = "struct<start: bigint, length: bigint, period: bigint>"


def find_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, runs, strongest, collapsed) per row.

    ``runs`` are ordered by start, then period.  ``strongest`` has the most
    periods, the first if tied, and is null without runs.  ``collapsed`` holds
    the words that stay when every run keeps one period, joined by one space.
    Null texts count as empty; rows that repeat are each described; an empty
    table gives no rows.
    """

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [_described(t) for t in b["text"]]
            found = pd.DataFrame(rows, columns=["n_words", "runs", "strongest", "collapsed"])
            found.insert(0, "id", b["id"].to_numpy())
            yield found

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(
        of_batches, f"id {kind}, n_words bigint, runs array<{RUN}>, strongest {RUN}, collapsed string"
    )
