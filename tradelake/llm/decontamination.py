"""Benchmark decontamination by greedy string tiling.

A document that shares a few words in a row with a benchmark item is tiled
against it: the longest match of words that are still free in both is marked,
again and again, so passages that were reordered or interrupted are still
found.  An item leaked if its marked words cover enough of it.

Words are runs of letters, digits and non-ASCII characters; the case of Latin
letters and all ASCII punctuation are ignored.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.hashing import Words, slices, text_bytes
from tradelake.llm.tables import map_arrow, read

MIN_MATCH_WORDS = 5
MIN_COVERAGE = 0.5
# Benchmark text that one pass over the documents holds in memory.
BLOCK_BYTES = 16 << 20

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20


def _words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    folded = _FOLD[data]
    # In UTF-8 the accented capitals of Latin-1 are 0xC3 and a byte from 0x80 to 0x9E.
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    folded[accented[data[accented] <= 0x9E]] += 0x20
    return Words(folded, offsets, _BETWEEN)


class Seeds:
    """All runs of ``size`` words in the benchmark, sorted by hash.  An item
    with fewer words is one shorter run."""

    def __init__(self, items: pa.Array, texts: pa.Array, size: int):
        words = _words(texts)
        self.ids, self.size = items.to_pylist(), size
        starts = np.cumsum(words.count) - words.count
        self.words = [words.hash[a : a + n] for a, n in zip(starts, words.count)]
        self.sizes = sorted({min(size, n) for n in words.count if n})
        self.tables = []
        for length in self.sizes:
            hashes, whole = words.runs(length)
            at = np.flatnonzero(whole & (np.minimum(size, words.count[words.row]) == length))
            at = at[np.argsort(hashes[at], kind="stable")]
            self.tables.append((hashes[at], words.row[at], at - starts[words.row[at]]))

    def hits(self, words: Words) -> tuple[np.ndarray, ...]:
        """Row, word in the text, item and word in the item of every seed that
        a text shares with an item."""
        found = [np.zeros((4, 0), np.int64)]
        text_start = np.cumsum(words.count) - words.count
        for length, (hashes, item, place) in zip(self.sizes, self.tables):
            runs, whole = words.runs(length)
            low = np.searchsorted(hashes, runs)
            match = whole & (hashes[np.minimum(low, len(hashes) - 1)] == runs)
            at = np.flatnonzero(match)
            times = np.searchsorted(hashes, runs[at], side="right") - low[at]
            seed = np.repeat(low[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(at, times)
            row = words.row[at]
            found.append(np.stack([row, at - text_start[row], item[seed], place[seed]]))
        return tuple(np.concatenate(found, axis=1))


def tiles(text_at: np.ndarray, item_at: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of one text and one item from the places of their shared
    seeds of ``seed`` words: (place in text, place in item, words) each."""
    # Seeds that follow one another in both are one match.
    order = np.lexsort((text_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    new = np.ones(len(order), bool)
    new[1:] = (text_at[1:] != text_at[:-1] + 1) | (item_at[1:] != item_at[:-1] + 1)
    head = np.flatnonzero(new)
    length = np.diff(np.append(head, len(order))) + seed - 1
    queue = [(-int(n), int(a), int(b)) for n, a, b in zip(length, text_at[head], item_at[head])]
    heapify(queue)
    in_text: set[int] = set()
    in_item: set[int] = set()
    out = []
    while queue:
        size, a, b = heappop(queue)
        free = [k for k in range(-size) if a + k not in in_text and b + k not in in_item]
        if len(free) == -size:
            in_text.update(range(a, a - size))
            in_item.update(range(b, b - size))
            out.append((a, b, -size))
            continue
        # Longer tiles took a part: what is left of the match waits its turn.
        runs = np.split(free, np.flatnonzero(np.diff(free) != 1) + 1) if free else []
        for run in runs:
            if len(run) >= seed:
                heappush(queue, (-len(run), a + int(run[0]), b + int(run[0])))
    return out


def _leaks(items: pa.Table, size: int, min_coverage: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = Seeds(items["item_id"].combine_chunks(), items["text"].combine_chunks(), size)
        for part in slices(batches, "text"):
            words = _words(part.column("text"))
            row, text_at, item, item_at = seeds.hits(words)
            order = np.lexsort((item, row))
            pair = np.stack([row[order], item[order]], axis=1)
            bounds = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]).any(axis=1))) if len(order) else []
            found = []
            for k, a in enumerate(bounds):
                at = order[a : bounds[k + 1] if k + 1 < len(bounds) else None]
                total = len(seeds.words[item[at[0]]])
                # Even all shared seeds together cover too little of most items.
                most = len(np.unique(item_at[at][:, None] + np.arange(min(size, total))))
                if most >= min_coverage * total:
                    marked = tiles(text_at[at], item_at[at], min(size, total))
                    covered = sum(n for _, _, n in marked) / total
                    if covered >= min_coverage:
                        found.append((row[at[0]], seeds.ids[item[at[0]]], covered, len(marked)))
            rows, ids, covered, count = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(ids, items.schema.field("item_id").type),
                    pa.array(covered, pa.float64()),
                    pa.array(count, pa.int64()),
                ],
                ["doc_id", "item_id", "coverage", "n_tiles"],
            )

    return search


def leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """A row (doc_id, item_id, coverage, n_tiles) for every benchmark item of
    which a document holds the share ``min_coverage`` or more, in matches of
    ``min_match`` words or more.

    A benchmark of any size is taken in blocks of ``block_bytes``, one pass
    over the documents each.  Null and empty texts match nothing; a repeated
    row of either table gives its rows again.
    """
    documents = documents.select("doc_id", "text")
    benchmark = benchmark.where("text is not null").select("item_id", "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, coverage double, n_tiles long"
    )
    found = None
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        part = map_arrow(documents, _leaks(items, min_match, min_coverage), schema)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Search all ``documents`` for all items of ``benchmark``."""
    return leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = leaked_items(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
