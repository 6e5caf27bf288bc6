"""Benchmark passages in texts: an Aho-Corasick automaton over word windows of the benchmark, one scan per text.

Words are runs of digits, letters a-z (A-Z count as a-z) and non-ASCII characters. A window is ten consecutive words of
an item; an item of fewer words is one window. Every word of a text inside an occurrence of a window is hit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

WINDOW_WORDS = 10
BLOCK_CHARS = 400_000  # benchmark text in one automaton, which takes up to about 200 MB; larger benchmarks take several
CHUNK_CHARS = 32_000_000  # text that waits in a task while several automata scan it one after the other

_WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20
    for byte in range(256))

def _normalized(text: str | None) -> bytes:
    """The text's UTF-8 bytes with A-Z folded and everything outside words blanked; positions stay the same."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)


def merged_runs(windows: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs of words, as (first, after), that windows cover together."""
    runs = []
    for first, after in sorted(windows, key=lambda window: window[1]):
        while runs and first <= runs[-1][1]:  # a long window may reach over several earlier runs
            first = min(first, runs.pop()[0])
        runs.append((first, after))
    return runs


class WindowMatcher:
    """Finds the windows of benchmark items, given as (item id, text) pairs."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]]):
        import ahocorasick

        windows: dict[str, tuple[int, set]] = {}
        for item, text in items:
            words = _normalized(text).decode("latin-1").split(" ")
            words = [word for word in words if word]
            size = min(WINDOW_WORDS, len(words))
            for first in range(len(words) - size + 1 if words else 0):
                windows.setdefault(f" {' '.join(words[first:first + size])} ", (size, set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in windows.items():
            self.automaton.add_word(window, found)
        self.automaton.make_automaton()
        self.empty = not windows

    def match(self, blanked: bytes) -> tuple[set[str | None], list[tuple[int, int]]]:
        """The items found in a normalised text, and the runs of words that their windows cover."""
        words = blanked.split()
        items, windows, seen, at = set(), [], 0, 0
        if words and not self.empty:
            scanned = f" {b' '.join(words).decode('latin-1')} "
            for end, (size, found) in self.automaton.iter(scanned):
                seen, at = seen + scanned.count(" ", at, end), end  # words that end here or before
                items |= found
                windows.append((seen - size, seen))
        return items, merged_runs(windows)


def _located(text: str, blanked: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs as spans of the original text's characters."""
    gaps = np.frombuffer(blanked, np.uint8) == 0x20
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gaps, [True])).view(np.int8)))
    leads = np.cumsum(np.append((np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) & 0xC0) != 0x80, 0))
    chars = np.append(0, leads)[edges]
    return [(int(chars[2 * first]), int(chars[2 * after - 1])) for first, after in runs]


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])
_HITS_TYPE = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"


@dataclass(frozen=True)
class Block:
    """A part of the benchmark that fits into one automaton; tasks fetch its (item id, text) pairs when they need them."""

    name: str
    items: Broadcast = field(compare=False)


@lru_cache(1)
def _matcher(block: Block) -> WindowMatcher:
    """One automaton at a time in each Python worker's memory."""
    return WindowMatcher(block.items.value)


def _judged(texts: list[str | None], blocks: list[Block]) -> list[tuple]:
    """The hits of each text, merged over all blocks of the benchmark."""
    blanked = [_normalized(text) for text in texts]
    found = [(set(), []) for _ in texts]
    for block in blocks:
        matcher = _matcher(block)
        for (items, runs), letters in zip(found, blanked):
            more, covered = matcher.match(letters)
            items |= more
            runs += covered
    rows = []
    for (items, runs), letters, text in zip(found, blanked, texts):
        runs = merged_runs(runs)
        rows.append((len(letters.split()), sum(after - first for first, after in runs),
                     sorted(item for item in items if item is not None), _located(text, letters, runs) if runs else []))
    return rows


def _answers(batches: list[pa.Array], blocks: list[Block]) -> Iterator[pa.Array]:
    """One array of hits for each array of texts."""
    rows = iter(_judged([text.as_py() for batch in batches for text in batch], blocks))
    for batch in batches:
        yield pa.array([next(rows) for _ in range(len(batch))], _HITS)


def _hits(blocks: list[Block]) -> Callable[..., Column]:
    @F.arrow_udf(returnType=_HITS_TYPE)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if len(blocks) == 1 or size > CHUNK_CHARS:
                yield from _answers(waiting, blocks)
                waiting, size = [], 0
        yield from _answers(waiting, blocks)

    return found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> list[Block]:
    """The benchmark's items in blocks of bounded size. The driver holds one block at a time."""
    context, run = benchmark.sparkSession.sparkContext, uuid.uuid4().hex
    blocks, items, size = [], [], 0

    def close() -> None:
        blocks.append(Block(f"{run}-{len(blocks)}", context.broadcast(items)))

    for item, content in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        if size and size + len(content or "") > BLOCK_CHARS:
            close()
            items, size = [], 0
        items.append((item, content))
        size += len(content or "")
    close()
    return blocks


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", into: str = "benchmark_hits") -> DataFrame:
    """`docs` with a struct column `into`: `n_words`, `n_hit`, `items` (sorted ids) and `spans` (start, end) of the hits.

    Spans count characters of the original text. Null texts have no words. Items without an id mark words but are not
    listed; rows that repeat an item id count as one item. An existing column named `into` is replaced. How the benchmark is
    cut into blocks changes nothing.
    """
    return docs.withColumn(into, _hits(_blocks(benchmark, item_id, item_text))(F.col(text)))
