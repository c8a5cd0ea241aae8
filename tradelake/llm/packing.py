"""Packing token sequences by Karmarkar-Karp multiway differencing.

Every document fills as many whole sequences as it can.  What is left of a few
hundred documents at a time is cut into pieces and spread over windows of
nearly equal length: two partial partitions at a time are merged, the fullest
windows of one with the emptiest of the other, those with the largest
imbalance first.  If a window then exceeds the capacity, the documents get one
window more.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.hashing import slices
from tradelake.llm.tables import map_arrow, read
from tradelake.llm.tokens import BATCH_BYTES, default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Small pieces even out: windows of these are padded by less than a hundredth.
PIECE_TOKENS = 512
GROUP_DOCUMENTS = 512


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Numbers of the items in each of at most ``windows`` windows of nearly
    equal sums."""
    # A partition is its windows that are not empty, fullest first, less what all hold.
    queue = [(-size, n, [(size, [n])]) for n, size in enumerate(sizes)]
    heapq.heapify(queue)
    number = len(queue)
    while len(queue) > 1:
        one, other = heapq.heappop(queue)[2], heapq.heappop(queue)[2]
        if len(one) + len(other) > windows:
            one = one + [(0, [])] * (windows - len(one))
            other = other + [(0, [])] * (windows - len(other))
            merged = [(a + b, p + q) for (a, p), (b, q) in zip(one, reversed(other))]
        else:
            merged = one + other
        merged.sort(key=lambda x: -x[0])
        least = merged[-1][0] if len(merged) == windows else 0
        if least:
            merged = [(size - least, items) for size, items in merged]
        heapq.heappush(queue, (-merged[0][0], number, merged))
        number += 1
    return [items for _, items in queue[0][2]] if queue else []


def packed_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """As few nearly equal windows as hold all items within the capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = differencing(sizes, windows)
        if all(sum(sizes[n] for n in items) <= capacity for items in found):
            return found
        windows += 1


def _pack(path: str, capacity: int, end_token: int, piece: int):
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(path)
        # Sequences are numbered within a task.
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held: list[tuple] = []
        documents = 0

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence, documents
            for items in packed_windows([len(x[3]) for x in held], capacity):
                offset = 0
                for doc, start, total, ids in map(held.__getitem__, items):
                    rows.append((doc, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            rows.clear()
            held.clear()
            documents = 0
            return pa.RecordBatch.from_arrays(columns, names)

        kind = pa.int64()
        for part in slices(batches, "text", BATCH_BYTES):
            tokens, bounds = library.ids(part.column("text"))
            kind = part.schema.field("doc_id").type
            for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                ids = np.append(tokens[a:b], np.uint32(end_token)).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, len(ids), sequence, 0, ids[start : start + capacity].tobytes()))
                    sequence += 1
                held += [(doc, start, len(ids), ids[start : start + piece]) for start in range(whole, len(ids), piece)]
                documents += 1
                if documents == GROUP_DOCUMENTS or len(rows) > GROUP_DOCUMENTS:
                    yield flush(kind)
        yield flush(kind)

    return pack


def packed(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    piece: int = PIECE_TOKENS,
) -> DataFrame:
    """A row for every piece of a document: where it starts in its document's
    tokens, its ``length``, its sequence and offset there, and its ``ids`` as
    little-endian 32-bit integers.

    Each document ends with ``end_token``; a null or empty text is that token
    alone.  Repeated rows are packed each.
    """
    path = tokenizer or default_tokenizer()
    inputs = documents.select("doc_id", "text")
    schema = (
        f"doc_id {inputs.schema['doc_id'].dataType.simpleString()}, start long, length long, "
        "doc_tokens long, sequence_id long, offset long, ids binary"
    )
    return map_arrow(inputs, _pack(path, capacity, end_token, min(piece, capacity)), schema)


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` and report every piece with a checksum of its
    ids."""
    return packed(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
