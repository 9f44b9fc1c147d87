"""Removes passages of benchmark items from training texts.

A suffix automaton holds all benchmark items at once, word by word.  A document's words
are fed through it, and the longest match that ends at each word is known at each step.
Matches of ``window`` words, or of a whole shorter item, are hits.

Words are runs of letters and digits with A-Z lower-cased.  A null or empty text has no
words and no hits; an item without words matches nothing; an item without an id counts
for hits but is not listed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import folded_words
from sensorflow.session import cut_lineage

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class ItemAutomaton:
    """A state stands for word sequences that end at the same places of the items.

    ``steps`` leads on by word, ``shorter`` to the state of the longest ending that
    occurs elsewhere too, ``longest`` tells the most words a state stands for.
    ``windows`` has, by state, the lengths and items of the windows that end there.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.steps: list[dict[int, int]] = [{}]
        self.shorter, self.longest = [-1], [0]
        self.number: dict[bytes, int] = {}
        coded = [(name, [self.number.setdefault(w, len(self.number)) for w in words]) for name, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for name, words in coded:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.steps[state][word]
                if at >= size:
                    self.windows.setdefault(self._ending(state, size), {}).setdefault(size, set()).add(name)
        self.least = min((size for sizes in self.windows.values() for size in sizes), default=0)

    def _copy(self, state: int, longest: int) -> int:
        self.steps.append(dict(self.steps[state]))
        self.shorter.append(self.shorter[state])
        self.longest.append(longest)
        self.shorter[state] = len(self.steps) - 1
        return len(self.steps) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.steps[state].get(word) == old:
            self.steps[state][word] = new
            state = self.shorter[state]

    def _extend(self, last: int, word: int) -> int:
        """The state of all that ``last`` stands for followed by ``word``."""
        known = self.steps[last].get(word)
        if known is None:
            self.steps.append({})
            self.shorter.append(0)
            self.longest.append(self.longest[last] + 1)
            new = len(self.steps) - 1
            while last >= 0 and word not in self.steps[last]:
                self.steps[last][word] = new
                last = self.shorter[last]
            if last < 0:
                return new
            known = self.steps[last][word]
        else:
            new = None
        if self.longest[known] != self.longest[last] + 1:
            split = self._copy(known, self.longest[last] + 1)
            self._redirect(last, word, known, split)
            known = split
        if new is None:
            return known
        self.shorter[new] = known
        return new

    def _ending(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words."""
        while self.longest[self.shorter[state]] >= size:
            state = self.shorter[state]
        return state

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Which words lie in a window that occurs, and the items of these windows."""
        hit, found = np.zeros(len(words), bool), set()
        coded = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        # Only stretches of benchmark words that are long enough for a window matter.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], coded >= 0, [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            if not self.least or end - start < self.least:
                continue
            state = length = 0
            for at, word in enumerate(coded[start:end].tolist(), start + 1):
                while state and word not in self.steps[state]:
                    state = self.shorter[state]
                    length = self.longest[state]
                state, length = self.steps[state][word], length + 1
                if length < self.least:
                    continue
                place = state
                while place > 0 and self.longest[place] >= self.least:
                    for size, names in self.windows.get(place, {}).items():
                        if size <= length:
                            hit[at - size:at] = True
                            found |= names
                    place = self.shorter[place]
        return hit, found


def long_runs(hits: list[int], least: int) -> list[int]:
    """Those hits that lie in a run of ``least`` or more."""
    places = np.array(hits, np.int64)
    runs = np.split(places, np.flatnonzero(np.diff(places) > 1) + 1)
    return [place for run in runs if len(run) >= least for place in run.tolist()]


def without(text: str, hits: list[int]) -> str:
    """The text with each run of hit words, and what stands within it, cut out."""
    spans = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for nth, word in enumerate(hits):
        if not nth or hits[nth - 1] != word - 1:
            parts.append(text[at:spans[word][0]])
        at = spans[word][1]
    return "".join([*parts, text[at:]])


def benchmark_blocks(items: DataFrame, item: str, text: str, block_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of about ``block_words`` words, so that each automaton is bounded."""
    words = items.agg(F.sum(F.octet_length(text) / 5)).first()[0] or 0
    blocks = int(words // block_words) + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64(text), F.lit(blocks)) == block)
        yield [(name, body) for name, body in own.select(F.col(item).cast("string"), text).collect() if body]


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                        window: int = 13, min_percent: int = 5, max_run: int = 30, block_words: int = 200_000,
                        found: str = "benchmark") -> DataFrame:
    """``docs`` with a struct ``found``: ``n_words``, ``hits`` (places of hit words, from 0),
    ``items`` (ids of the items whose windows occur, as sorted text) and ``rest``.

    ``rest`` is the text to keep, if something has to go: all hit words, and what stands
    between these, if they make up ``min_percent`` of the document's words; else those in
    runs of more than ``max_run`` words.  It is null for documents that stay as they are.

    A benchmark of more than ``block_words`` words is searched block by block, and what
    was found so far is written to the checkpoint folder in between.  A column named like
    ``found`` is replaced.
    """
    kind = "n_words long, hits array<int>, items array<string>, rest string"
    own = [c for c in docs.columns if c != found]
    rows = docs.select(*own, F.lit(None).cast(f"struct<{kind}>").alias(found))

    def searched(automaton: Broadcast) -> Callable[..., Column]:
        @F.arrow_udf(kind)
        def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            out = []
            for body, before in zip(texts, earlier):
                words = folded_words(body.as_py())
                hit, names = automaton.value.find(words)
                before = before.as_py() or {"hits": [], "items": []}
                hits = sorted({*np.flatnonzero(hit).tolist(), *before["hits"]})
                gone = hits if 100 * len(hits) >= min_percent * len(words) else long_runs(hits, max_run + 1)
                out.append({"n_words": len(words), "hits": hits,
                            "items": sorted({*before["items"], *(n for n in names if n is not None)}),
                            "rest": without(body.as_py(), gone) if gone else None})
            return pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())),
                                            ("items", pa.list_(pa.string())), ("rest", pa.string())]))

        return search.asNondeterministic()  # so that filters on its result don't search again

    for nth, block in enumerate(benchmark_blocks(items, item, item_text, block_words)):
        rows = cut_lineage(rows) if nth else rows
        automaton = ItemAutomaton([(name, folded_words(body)) for name, body in block], window)
        search = searched(docs.sparkSession.sparkContext.broadcast(automaton))  # of one block at most
        rows = rows.select(*own, search(F.col(text), F.col(found)).alias(found))
    return rows


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``folder`` is text of its benchmark items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found, hit = F.col("benchmark"), F.size("benchmark.hits").cast("long")
    return find_benchmark_text(docs, items).select(
        "doc_id", found["n_words"].alias("n_words"), hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", found["items"]).cast("binary"), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= found["n_words"])).alias("contaminated"))
