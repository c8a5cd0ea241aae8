"""Removal of long byte strings that occur before, by a depth-limited sort.

All suffixes of all texts are ordered by their first ``window`` bytes only, one
digit a pass; suffixes that are still together after the last digit are
exactly the repeated windows.  Three digits are enough:

1. The anchor: of the windows that start near each other, most share the
   seed (a third of a window long) with the smallest hash.  Windows of one
   anchor travel as one row, a cell.  Equal cells are repeats as a whole.
2. The bytes to the left or right of the anchor.  Of different cells around
   equal seeds, only those that agree on one side can share a window.
3. The whole window, for the few windows that are left.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.hashing import SLICE_BYTES, Ranges, mix, slices, text_bytes
from tradelake.llm.tables import map_arrow, read, stored

WINDOW_BYTES = 100
# The largest number of sorted cells that are compared at once.
GROUP_CELLS = 1 << 20
_FIELD = 12  # bits of a cell's width and of its anchor's place, beside its start
_MASK = (1 << _FIELD) - 1
_SETTLED = _MASK  # an anchor's place that marks a cell already known as a repeat


def _sizes(window: int) -> tuple[int, int]:
    """Bytes of a seed, and of the text beside it that the second digit takes."""
    if not 12 <= window < _SETTLED:
        raise ValueError(f"a window has 12 to {_SETTLED - 1} bytes")
    seed = window // 3
    return seed, (window - seed) // 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _cells(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Key, hash, row, start, width and anchor's place of each run of windows
    with one anchor."""
    seed, side = _sizes(window)
    if len(data) < window:
        return tuple(np.zeros(0, np.uint64 if k < 2 else np.int64) for k in range(6))
    ranges = Ranges(data)
    seeds = mix(ranges.all_of_length(seed))
    ranked = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    anchor = (_sliding_least(ranked, window - seed + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.arange(len(anchor))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = start + window <= offsets[row + 1]
    start, row, anchor = start[inside], row[inside], anchor[inside]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    head = np.flatnonzero(new)
    width = np.diff(np.append(head, len(start)))
    start, row, anchor = start[head], row[head], anchor[head]
    place = anchor - start
    whole = ranges.of(start, start + width - 1 + window)
    whole = mix(whole + mix((width << _FIELD | place).astype(np.uint64)))
    left = mix(ranges.of(np.maximum(anchor - side, 0), anchor))
    after = np.minimum(anchor + seed, len(data))
    right = mix(ranges.of(after, np.minimum(after + side, len(data))))
    key = (seeds[anchor] & np.uint64(0xFFFFFFFF)) << np.uint64(32)
    key |= (left >> np.uint64(48)) << np.uint64(16) | right >> np.uint64(48)
    return key, whole, row, start, width, place


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            ids = part.column("doc_id").to_numpy()
            # A text longer than a slice is cut into pieces that overlap by a window.
            for at in range(0, len(data), 2 * SLICE_BYTES):
                end = min(len(data), at + 2 * SLICE_BYTES + window - 1)
                key, whole, row, start, width, place = _cells(data[at:end], np.clip(offsets, at, end) - at, window)
                start = start + at - offsets[row]
                doc = ids[row]
                # Copies within the slice are settled here, so a string that is
                # everywhere reaches the shuffle once a slice.
                order = np.lexsort((start, doc, whole, key))
                same = np.zeros(len(order), bool)
                same[1:] = (whole[order][1:] == whole[order][:-1]) & (key[order][1:] == key[order][:-1])
                first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
                again = order[same & ((doc[order] != doc[first]) | (start[order] != start[first]))]
                key[again] = mix(key[again] + start[again].astype(np.uint64) + doc[again].astype(np.uint64))
                place[again] = _SETTLED
                packed = start << 2 * _FIELD | width << _FIELD | place
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (key.view(np.int64), whole.view(np.int64), doc, packed)],
                    ["key", "whole", "doc", "packed"],
                )

    return cut


def _shared(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the chosen keys occur more than once among the chosen."""
    out = np.zeros(len(keys), bool)
    chosen = np.flatnonzero(among)
    _, inverse, count = np.unique(keys[chosen], return_inverse=True, return_counts=True)
    out[chosen] = count[inverse] > 1
    return out


def _compare(window: int):
    seed, side = _sizes(window)

    def decide(rows: list[np.ndarray], before: tuple, partial: bool) -> tuple[pa.RecordBatch, tuple]:
        key, whole, doc, packed = rows
        start, width, place = packed >> 2 * _FIELD, packed >> _FIELD & _MASK, packed & _MASK
        settled = place == _SETTLED
        same = np.zeros(len(key), bool)
        same[1:] = (key[1:] == key[:-1]) & (whole[1:] == whole[:-1])
        lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
        first_doc, first_start = doc[lead], start[lead]
        if before and before[:2] == (key[0], whole[0]):
            first_doc[lead == 0], first_start[lead == 0] = before[2:]
            same[0] = True
        repeat = settled | (same & ((doc != first_doc) | (start != first_start)))
        distinct = ~same & ~settled
        # Windows far enough to the left of their anchor hold the bytes on its left, the others those on its right.
        last = start + width - 1
        left, right = distinct & (place >= side), distinct & (start + place - last <= window - seed - side)
        if not partial:
            left = _shared(key >> 16, left)
            right = _shared((key >> 32 << 16) | (key & 0xFFFF), right)
        anchor = start + place
        unsure = left | right
        low = np.where(right, np.where(left, start, np.maximum(start, anchor - (window - seed - side))), start)
        high = np.where(left, np.where(right, last, np.minimum(last, anchor - side)), last)
        out = pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([doc[repeat], doc[unsure]])),
                pa.array(np.concatenate([start[repeat], low[unsure]])),
                pa.array(np.concatenate([last[repeat] + window, high[unsure] + 1])),
                pa.array(np.arange(repeat.sum() + unsure.sum()) < repeat.sum()),
            ],
            ["doc", "start", "end", "repeated"],
        )
        return out, (key[-1], whole[-1], first_doc[-1], first_start[-1])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, partial = [np.zeros(0, np.int64)] * 4, (), False
        for batch in batches:
            held = [np.concatenate([x, y.to_numpy()]) for x, y in zip(held, batch.columns)]
            ends = np.flatnonzero(held[0][1:] >> 32 != held[0][:-1] >> 32) + 1
            if len(ends):
                # The first group may have begun in rows that are gone.
                cut = ends[0] if partial else ends[-1]
                out, before = decide([x[:cut] for x in held], before, partial)
                yield out
                held, partial = [x[cut:] for x in held], False
            elif len(held[0]) > GROUP_CELLS:
                out, before = decide(held, before, True)
                yield out
                held, partial = [x[:0] for x in held], True
        if len(held[0]):
            yield decide(held, before, partial)[0]

    return compare


def _first_of_run(same: np.ndarray) -> np.ndarray:
    """For each row, where its run of equal rows begins."""
    return np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))


def _windows(window: int):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            data, digests, places = data.tobytes(), [], []
            for row, (doc, unsure) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("unsure").to_pylist())):
                base = int(offsets[row])
                for span in unsure or ():
                    for start in range(span["start"], span["end"]):
                        at = base + start
                        digests.append(hashlib.blake2b(data[at : at + window], digest_size=16).digest())
                        places.append((doc, start, start - span["start"]))
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
            doc, start, place = np.array(places, np.int64).reshape(-1, 3).T
            # As with cells, copies within the slice are settled here.
            order = np.lexsort((start, doc, low, high))
            high, low, doc, start, place = (x[order] for x in (high, low, doc, start, place))
            same = np.append(False, (high[1:] == high[:-1]) & (low[1:] == low[:-1]))[: len(high)]
            first = _first_of_run(same)
            settled = (doc != doc[first]) | (start != start[first])
            high[settled] ^= mix(doc[settled].view(np.uint64) + start[settled].view(np.uint64)).view(np.int64)
            packed = start << (_FIELD + 1) | place << 1 | settled
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (high, low, doc, packed)], ["high", "low", "doc", "packed"])

    return expand


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted windows, all but the first of each content."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, packed = (x.to_numpy() for x in batch.columns)
        start, settled = packed >> (_FIELD + 1), (packed & 1).astype(bool)
        same = np.append(False, (high[1:] == high[:-1]) & (low[1:] == low[:-1]))
        first = _first_of_run(same)
        first_doc, first_start = doc[first], start[first]
        if before and before[:2] == (high[0], low[0]):
            first_doc[first == 0], first_start[first == 0] = before[2:]
        before = (high[-1], low[-1], first_doc[-1], first_start[-1])
        later = settled | (doc != first_doc) | (start != first_start)
        cell = start - (packed >> 1 & _MASK)
        yield pa.RecordBatch.from_arrays([pa.array(x[later]) for x in (doc, cell, start)], ["doc", "cell", "start"])


def repeated_spans(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc`` and ``spans``: the byte ranges of a document that are covered by
    strings of ``window`` bytes which also start earlier, in a document with a
    smaller id or before in the same one.  Spans are sorted and may overlap;
    documents without any have no row.

    Texts count as UTF-8, a null as empty; texts shorter than a window have no
    spans.  Rows with a null id are left out.  Rows that repeat an id are the
    same document, and what is found in one of them is reported for the id.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    cells = map_arrow(documents, _cut(window), "key long, whole long, doc long, packed long")
    ordered = cells.repartition(F.shiftright("key", 32)).sortWithinPartitions("key", "whole", "doc", "packed")
    found = stored(map_arrow(ordered, _compare(window), "doc long, start long, end long, repeated boolean"), "cells")

    span = F.struct("start", "end")
    unsure = found.where("not repeated").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(span).alias("unsure"))
    windows = map_arrow(documents.join(unsure, "doc_id", "left"), _windows(window), "high long, low long, doc long, packed long")
    windows = windows.repartition("high").sortWithinPartitions("high", "low", "doc", "packed")
    later = map_arrow(windows, _later, "doc long, cell long, start long")
    # All windows of a cell hold its seed, so together they cover one range.
    again = later.groupBy("doc", "cell").agg(F.min("start").alias("start"), (F.max("start") + window).alias("end"))
    again = stored(again.select("doc", "start", "end"), "windows")
    spans = found.where("repeated").select("doc", "start", "end").unionByName(again)
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _merged(spans: list[dict], size: int) -> list[list[int]]:
    """Sorted ranges as the maximal ones they cover, within a text's length."""
    out: list[list[int]] = []
    for span in spans:
        end = min(span["end"], size)
        if out and span["start"] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        elif span["start"] < end:
            out.append([span["start"], end])
    return out


def _texts(part: pa.RecordBatch) -> Iterator[tuple[bytes, list[list[int]]]]:
    """Each text and its ranges to remove; the spans are the last column."""
    data, offsets = text_bytes(part.column("text"))
    data = data.tobytes()
    for row, spans in enumerate(part.columns[-1].to_pylist()):
        text = data[offsets[row] : offsets[row + 1]]
        yield text, _merged(spans or [], len(text))


def _kept(text: bytes, removed: list[list[int]]) -> list[bytes]:
    edges = [0, *(edge for span in removed for edge in span), len(text)]
    return [text[a:b] for a, b in zip(edges[::2], edges[1::2])]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        rows = []
        for text, removed in _texts(part):
            digest = hashlib.sha256()
            for piece in _kept(text, removed):
                digest.update(piece)
            rows.append((len(text), sum(b - a for a, b in removed), len(removed), digest.hexdigest()))
        columns = [pa.array(x) for x in zip(*rows)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        kept = []
        for text, removed in _texts(part):
            # A character stays whole if any of its bytes stays.
            inner = []
            for a, b in removed:
                while a < b and text[a] & 0xC0 == 0x80:
                    a += 1
                while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
                    b -= 1
                inner.append([a, b])
            kept.append(b"".join(_kept(text, inner)).decode())
        at = part.schema.get_field_index("text")
        yield part.set_column(at, "text", pa.array(kept, pa.string())).select(part.schema.names[:-1])


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """For all ``documents``, how much repeats earlier text, and a digest of
    the bytes that stay."""
    documents = read(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(documents).withColumnRenamed("doc", "doc_id")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_arrow(documents.join(spans, "doc_id", "left"), _digests, schema)


def without_repeats(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """The documents with the texts that stay, and ``n_chars`` brought up to
    date if there is such a column.  A document of which nothing stays goes;
    one that was empty before stays."""
    key, found = (name + "_" * max(map(len, documents.columns)) for name in ("doc", "spans"))  # names that no column has
    spans = repeated_spans(documents, window).toDF(key, found)
    inputs = documents.join(spans, documents["doc_id"] == spans[key], "left").drop(key)
    changed = inputs.where(F.col(found).isNotNull())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    cleaned = map_arrow(changed.select(*documents.columns, found), _cleaned, schema).where("text <> ''")
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(kind))
    return inputs.where(F.col(found).isNull()).select(documents.columns).unionByName(cleaned.select(documents.columns))
