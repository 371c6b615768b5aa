"""Benchmark items that leaked into documents, by greedy string tiling.

A document and an item are compared if they share enough runs of ``LEAST_RUN`` words.  Then the
longest common run that is still free in both is marked again and again, until none of
``LEAST_RUN`` words is left; Karp-Rabin hashes of ever shorter runs find the matches.  An item
counts as leaked when the marked tiles cover at least ``LEAST_COVERAGE`` of its words, in
whatever order the document has them.

Words are runs of letters and digits in lower case.  Items with fewer than ``LEAST_RUN`` words
count as leaked when a document has their whole word sequence.  Items without words and null
texts match nothing.

Items are broadcast in blocks of bounded size, each compared with all documents, so that a
benchmark of any size fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.tables import read_documents
from churnlake.llm.words import MULTIPLIER, matched_hashes, run_hashes, text_bytes
from churnlake.sources.raw import read_source

WORDS = re.compile(r"[^\W_]+")
LEAST_RUN = 5
LEAST_COVERAGE = 0.8
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22
# MULTIPLIER times this is 1 modulo 2 ** 64.
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


class ItemBlock:
    """Benchmark items with an index of their word runs."""

    def __init__(self, ids: list[int], words: list[np.ndarray]):
        self.ids, self.words = ids, words
        # Every place counts, also where an item repeats itself.
        runs = [run_hashes(item, LEAST_RUN) for item in words]
        hashes = np.concatenate([np.empty(0, np.uint64), *runs])
        order = np.argsort(hashes, kind="stable")
        self.runs = hashes[order]
        self.items = np.repeat(np.arange(len(words)), [len(r) for r in runs])[order]
        # A tile of n words has n - 4 runs, at least n / 5, so a leak shares this many places.
        self.least_shared = np.array([LEAST_COVERAGE * len(item) / LEAST_RUN for item in words])
        # Most runs of a document are in no item; one bit each tells.
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.runs >> np.uint64(64 - FILTER_BITS)] = True
        # Items shorter than a run, by their length: indexes and hashes of the whole sequences.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in range(1, LEAST_RUN):
            places = np.array([i for i, item in enumerate(words) if len(item) == length], np.int64)
            if len(places):
                self.short[length] = places, np.concatenate([run_hashes(words[i], length) for i in places])

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Indexes of the items that share enough runs with a document."""
        runs = run_hashes(text, LEAST_RUN)
        runs = np.unique(runs[self.seen[runs >> np.uint64(64 - FILTER_BITS)]])
        low, high = np.searchsorted(self.runs, runs, "left"), np.searchsorted(self.runs, runs, "right")
        found = np.concatenate([np.empty(0, np.int64), *(self.items[a:b] for a, b in zip(low, high, strict=True))])
        shared = np.bincount(found.astype(np.int64), minlength=len(self.ids))
        return np.flatnonzero((shared > 0) & (shared >= self.least_shared))

    def short_items(self, text: np.ndarray) -> Iterator[int]:
        """Indexes of the items shorter than a run that a document has as a whole."""
        for length, (places, hashes) in self.short.items():
            yield from places[np.isin(hashes, run_hashes(text, length))]


class FreeRuns:
    """Runs of any length in a word sequence that touch no marked word.

    Sums of the words times rising powers give the hash of each run in one subtraction, so that
    every length costs one pass.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.marked = words, np.zeros(len(words), bool)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(MULTIPLIER, len(words)))])
        self.scale = powers(INVERSE, len(words))

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of the free runs of ``length`` words."""
        taken = np.concatenate([[0], np.cumsum(self.marked)])
        places = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
        return (self.sums[places + length] - self.sums[places]) * self.scale[places], places

    def is_free(self, place: int, length: int) -> bool:
        """Whether a run touches no mark.  Marks are never shorter than the runs asked for, so
        its ends tell."""
        return not (self.marked[place] or self.marked[place + length - 1])


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2 ** 64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base)])[:count]


def longest_common(item: FreeRuns, text: FreeRuns, most: int) -> int:
    """Length of the longest free run that both have, at most ``most``; 0 if under ``LEAST_RUN``.
    Whoever shares a run shares its parts, so halving finds it."""
    least, most = LEAST_RUN - 1, min(most, len(item.words), len(text.words))
    while least < most:
        length = (least + most + 1) // 2
        if np.isin(item.of_length(length)[0], text.of_length(length)[0]).any():
            least = length
        else:
            most = length - 1
    return least if least >= LEAST_RUN else 0


def shared_stretches(item: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, int]:
    """The text without the words that are in no common run, each gap as one 0, and the length
    of its longest stretch."""
    common = np.isin(run_hashes(text, LEAST_RUN), run_hashes(item, LEAST_RUN))
    useful = np.convolve(common, np.ones(LEAST_RUN, int)) > 0
    bounds = np.flatnonzero(np.diff(np.r_[False, useful, False])).reshape(-1, 2)
    stretches = [np.r_[text[start:end], np.uint64(0)] for start, end in bounds]
    return np.concatenate(stretches), int((bounds[:, 1] - bounds[:, 0]).max())


def mark_common(item: FreeRuns, text: FreeRuns, length: int) -> None:
    """Mark the common runs of ``length`` words, each place once, in the order of the item."""
    hashes, places = item.of_length(length)
    text_hashes, text_places = text.of_length(length)
    order = np.argsort(text_hashes, kind="stable")
    low = np.searchsorted(text_hashes[order], hashes, "left")
    high = np.searchsorted(text_hashes[order], hashes, "right")
    # The first place of each hash that may still be free: marks stay.
    first: dict[int, int] = {}
    for i in np.flatnonzero(low < high):
        place, start = places[i], int(low[i])
        if not item.is_free(place, length):
            continue
        at = first.get(start, start)
        while at < high[i] and not text.is_free(text_places[order[at]], length):
            at += 1
        first[start] = at
        for other in text_places[order[at : high[i]]]:
            same = np.array_equal(item.words[place : place + length], text.words[other : other + length])
            if same and text.is_free(other, length):
                item.marked[place : place + length] = True
                text.marked[other : other + length] = True
                break


def tile_coverage(words: np.ndarray, text: np.ndarray) -> float:
    """Share of an item's words in tiles that the text has too."""
    stretches, length = shared_stretches(words, text)
    item, rest = FreeRuns(words), FreeRuns(stretches)
    while length := longest_common(item, rest, length):
        mark_common(item, rest, length)
        length -= 1
    return float(item.marked.mean())


def leaked_items(text: np.ndarray, block: ItemBlock) -> list[tuple[int, float]]:
    covered = ((i, tile_coverage(block.words[i], text)) for i in block.candidates(text))
    whole = [(block.ids[i], 1.0) for i in block.short_items(text)]
    return whole + [(block.ids[i], share) for i, share in covered if share >= LEAST_COVERAGE]


def item_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items in broadcast blocks of at most ``BLOCK_WORDS`` words and one item."""
    context = benchmark.sparkSession.sparkContext
    ids, words, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").toLocalIterator():
        found = matched_hashes((row["text"] or "").encode(), WORDS)
        if not len(found):
            continue
        ids, words, size = [*ids, row["item_id"]], [*words, found], size + len(found)
        if size >= BLOCK_WORDS:
            yield context.broadcast(ItemBlock(ids, words))
            ids, words, size = [], [], 0
    if ids:
        yield context.broadcast(ItemBlock(ids, words))


def leaks_into(text: Column, block: Broadcast) -> Column:
    """Array of ``(item_id, coverage)`` of the items of a block that a text contains."""

    @F.arrow_udf("array<struct<item_id:bigint,coverage:double>>")
    def leaks(texts: pa.Array) -> pa.Array:
        found = [leaked_items(matched_hashes(text, WORDS), block.value) for text in text_bytes(texts)]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        ids, shares = [i for row in found for i, _ in row], [s for row in found for _, s in row]
        values = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(shares, pa.float64())], ["item_id", "coverage"])
        return pa.ListArray.from_arrays(offsets, values)

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage`` of every benchmark item found in a document."""
    parts = [
        docs.select("doc_id", F.explode(leaks_into(F.col("text"), block)).alias("leak")).select("doc_id", "leak.*")
        for block in item_blocks(benchmark)
    ]
    nothing = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double")
    return reduce(DataFrame.union, parts) if parts else nothing


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in any document."""
    return find_leaks(read_documents(spark, folder), read_source(spark, folder, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    for block in item_blocks(read_source(spark, folder, "benchmark")):
        docs = docs.where(F.size(leaks_into(F.col("text"), block)) == 0)
    return docs
