"""Alignment of two tokenizers over the same texts.

Texts are cut into pieces that no token of either tokenizer crosses, mostly a
word each, so tokens of both end together at the end of every piece.  The same
pieces come again and again: a task aligns each once and keeps the results in
NumPy columns, which need little memory.
"""

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.hashing import SLICE_BYTES, slices, text_bytes
from tradelake.llm.tables import map_arrow, read, stored
from tradelake.llm.tokens import Encoder, Pieces, default_tokenizer, encoder, spread_out

OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"
# Pieces that a task remembers, at about 80 bytes each, and the most bytes of one.
KNOWN_PIECES = 1 << 18
KNOWN_BYTES = 1 << 24
# Pairs in one batch of counts.
COUNTED_PAIRS = 1 << 14
# Documents whose links are scored at once.
SCORED_ROWS = 512


def _pool(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(values), np.uint8), np.fromiter(map(len, values), np.int64, len(values))


def _chosen(ids: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the chosen rows only, and the bounds of all rows in them."""
    count = np.where(rows, np.diff(bounds), 0)
    return ids[np.repeat(rows, np.diff(bounds))], np.append(0, np.cumsum(count))


class Alignments:
    """Alignments of pieces.  Of each piece there are the numbers of tokens on
    either side, the groups as text, ``a1,a2|b1;a3|b2;``, and the links: the
    last token of either side in each group, as they end together."""

    def __init__(self, left: Encoder, right: Encoder):
        self.sides = [_pool(x.vocabulary) for x in (left, right)]
        self.shift = len(left.vocabulary)
        # Ids as text before a further id of their side and as a group's last ones.
        names = [b"%d" % k for x in (left, right) for k in range(len(x.vocabulary))]
        ends = [b"|"] * self.shift + [b";"] * len(right.vocabulary)
        self.names = _pool([x + b"," for x in names] + [x + end for x, end in zip(names, ends)])
        self.pairs, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.forget()

    def forget(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        # By place: whether both sides give the piece back, its tokens, and how often it was met.
        self.good, self.number, self.met = np.zeros(0, bool), np.zeros((2, 0), np.int64), np.zeros(0, np.int64)
        self.text, self.text_size = np.zeros(0, np.uint8), np.zeros(0, np.int64)
        self.links, self.link_size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def unknown(self, keys: np.ndarray) -> np.ndarray:
        """Which of the distinct keys are new."""
        if len(self.keys) + len(keys) > KNOWN_PIECES or len(self.text) + self.links.nbytes > KNOWN_BYTES:
            self.count_links()
            self.forget()
        at = np.searchsorted(self.keys, keys)
        return np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))

    def add(self, keys: np.ndarray, data: np.ndarray, ends: np.ndarray, *sides: tuple[np.ndarray, np.ndarray]) -> None:
        """Align new pieces, given by their bytes and the ids of each side."""
        good = np.ones(len(keys), bool)
        for (pool, size), (ids, bounds) in zip(self.sides, sides):
            joined, at = spread_out(pool, size, ids)
            if not np.array_equal(joined, data):
                at = at[bounds]
                for k in range(len(keys)):
                    good[k] &= np.array_equal(joined[at[k] : at[k + 1]], data[ends[k] : ends[k + 1]])
        (a, a_bounds), (b, b_bounds) = (_chosen(*x, good) for x in sides)

        # Both sides now hold the same bytes, so one count of bytes places all ends.
        a_end, b_end = np.cumsum(self.sides[0][1][a]), np.cumsum(self.sides[1][1][b])
        a_last, b_last = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        # Each group's left ids come before its right ones.
        order = np.argsort(np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1]), kind="stable")
        size = len(self.names[1]) // 2
        name = np.concatenate([a + size * a_last, b + self.shift + size * b_last])
        text, text_ends = spread_out(*self.names, name[order])

        place = np.append(self.place, len(self.keys) + np.arange(len(keys)))
        keys = np.append(self.keys, keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.place = keys[order], place[order]
        self.good, self.met = np.append(self.good, good), np.append(self.met, np.zeros(len(good), np.int64))
        self.number = np.append(self.number, [np.diff(a_bounds), np.diff(b_bounds)], axis=1)
        self.text, self.text_size = np.append(self.text, text), np.append(self.text_size, np.diff(text_ends[a_bounds + b_bounds]))
        self.links = np.append(self.links, a[a_last].astype(np.int64) << 32 | b[b_last])
        self.link_size = np.append(self.link_size, np.diff(np.append(0, np.cumsum(a_last))[a_bounds]))

    def columns(self, keys: np.ndarray, which: np.ndarray, bounds: np.ndarray, filled: np.ndarray) -> list[pa.Array]:
        """Numbers of tokens, groups and links of texts, given by their pieces
        and the bounds of each text in these.  Texts that are not ``filled``, or
        that have a piece which a side does not give back, have none."""
        place = self.place[np.searchsorted(self.keys, keys)][which]
        wrong = np.append(0, np.cumsum(~self.good[place]))[bounds]
        place, bounds = _chosen(place, bounds, filled & (np.diff(wrong) == 0))
        self.met += np.bincount(place, minlength=len(self.met))
        numbers = [pa.array(np.diff(np.append(0, np.cumsum(x[place]))[bounds])) for x in self.number]
        text, ends = spread_out(self.text, self.text_size, place)
        ends = ends[bounds]
        some = np.diff(ends) > 0
        # Without the mark after a text's last group.
        text, ends = np.delete(text, ends[1:][some] - 1), ends - np.append(0, np.cumsum(some))
        groups = pa.StringArray.from_buffers(len(some), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text))
        links, ends = spread_out(self.links, self.link_size, place)
        ends = pa.array(ends[bounds].astype(np.int32))
        return [*numbers, groups, *(pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (links >> 32, links & 0xFFFFFFFF))]

    def count_links(self) -> None:
        """Add the links of all texts since the last count to ``pairs``, in
        order, and their ``counts``."""
        counts = np.repeat(self.met, self.link_size)
        keys, counts = np.append(self.pairs, self.links[counts > 0]), np.append(self.counts, counts[counts > 0])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.pairs, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.met[:] = 0


def _align(left_path: str, right_path: str):
    names = ["doc_id", "n_a", "n_b", "groups", "linked_a", "linked_b", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = encoder(left_path, True), encoder(right_path, True)
        known, kind = Alignments(left, right), None
        for part in slices(batches, "text", SLICE_BYTES // 4):
            texts = part.column("text").fill_null("")
            spaced = pc.binary_join_element_wise("", texts, " ")
            filled = np.diff(text_bytes(spaced)[1]) > 1
            if left.by_piece and right.adds_space:
                pieces = Pieces(spaced)
                keys, which, bounds = pieces.keys, pieces.which, pieces.bounds
                new, data, ends = pieces.chosen(known.unknown(keys))
                known.add(keys[new], data, ends, *(x.ids_in_turn(data, ends, pieces.inner[new]) for x in (left, right)))
            else:  # each text is one piece
                known.count_links()
                known.forget()
                which, bounds = np.arange(len(texts)), np.arange(len(texts) + 1)
                keys = which.astype(np.uint64)
                known.add(keys, *text_bytes(spaced), left.ids(spaced), right.ids(texts))
            kind = part.schema.field("doc_id").type
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *known.columns(keys, which, bounds, filled), pa.nulls(part.num_rows, pa.int64())], names
            )
        known.count_links()
        for at in range(0, len(known.pairs), COUNTED_PAIRS):
            # A pair and its count in this task, as a row without a document.
            pairs, counts = known.pairs[at : at + COUNTED_PAIRS], known.counts[at : at + COUNTED_PAIRS]
            one = pa.array(np.arange(len(pairs) + 1, dtype=np.int32))
            a, b = (pa.ListArray.from_arrays(one, pa.array(x.astype(np.int32))) for x in (pairs >> 32, pairs & 0xFFFFFFFF))
            rest = [pa.nulls(len(a), x) for x in (kind, pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([*rest, a, b, pa.array(counts)], names)

    return align


def aligned(documents: DataFrame, tokenizer: str | None = None, other: str | None = None) -> DataFrame:
    """For every row ``doc_id``, the number of tokens by either tokenizer
    (``n_a``, ``n_b``), the ``groups`` of tokens that cover the same bytes
    (``a1,a2|b1;a3|b2,b3``, ids in order), and the linked tokens, those that
    end together, as two arrays ``linked_a`` and ``linked_b``.

    Rows with ``links`` are no documents but counts, for ``link_counts``:
    how many links of some documents hold the pair.

    The first tokenizer gets a space before the text, as the other adds one
    itself; strings of special tokens are plain text.  A text that is null or
    empty, or that a tokenizer does not give back byte for byte, has no
    tokens.  Repeated rows are aligned each; other columns are not read.
    """
    path = tokenizer or default_tokenizer()
    other = other or os.path.join(os.environ["TOKENIZER_DIR"], OTHER_TOKENIZER_FILE)
    inputs = documents.select("doc_id", "text")
    kind = inputs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, groups string, linked_a array<int>, linked_b array<int>, links long"
    return map_arrow(inputs, _align(path, other), schema)


def link_counts(alignments: DataFrame) -> DataFrame:
    """``a``, ``b`` and how many links hold this pair in all documents.

    Of two linked tokens the shorter is the end of the longer, so there are at
    most as many pairs as both vocabularies have tokens and ends of tokens,
    however many documents there are.
    """
    pair = F.element_at("linked_a", 1).alias("a"), F.element_at("linked_b", 1).alias("b")
    return alignments.where("links is not null").groupBy(*pair).agg(F.sum("links").alias("links"))


def with_link_scores(alignments: DataFrame, counts: pd.DataFrame) -> DataFrame:
    """Add ``n_links``, ``count_sum``, the sum of the links' counts, and
    ``n_best``: links whose pair has the highest count of its second token."""
    key = counts["a"].to_numpy(np.int64) << 32 | counts["b"].to_numpy(np.int64)
    best = (counts["links"] == counts.groupby("b")["links"].transform("max")).to_numpy()
    order = np.argsort(key)
    key, count, best = key[order], counts["links"].to_numpy(np.int64)[order], best[order]
    kept = [x for x in alignments.columns if x not in ("linked_a", "linked_b", "links")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(at, SCORED_ROWS) for x in batches for at in range(0, x.num_rows, SCORED_ROWS)):
            a, b = (batch.column(x) for x in ("linked_a", "linked_b"))
            links = np.diff(a.offsets.to_numpy())
            row = np.repeat(np.arange(len(links)), links)
            at = np.searchsorted(key, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy())
            # Whole numbers: sums of weights as floats would lose digits.
            total = np.append(0, np.cumsum(count[at]))[np.append(0, np.cumsum(links))]
            columns = [links.astype(np.int64), np.bincount(row[best[at]], minlength=len(links)), np.diff(total)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in kept), *map(pa.array, columns)], [*kept, "n_links", "n_best", "count_sum"]
            )

    schema = ", ".join(f"`{x}` {alignments.schema[x].dataType.simpleString()}" for x in kept)
    return map_arrow(alignments.where("links is null"), score, f"{schema}, n_links long, n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align both tokenizers on all ``documents``, with a digest of the groups
    and how usual the links are in the whole corpus."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    number = F.size("linked_a").cast("long")  # each group ends with a link
    found = aligned(read(spark, folder, "documents"))
    found = stored(found.select("doc_id", "n_a", "n_b", number.alias("n_groups"), groups.alias("groups_sha256"), "linked_a", "linked_b", "links"), "alignments")
    scored = with_link_scores(found, link_counts(found).toPandas())
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
