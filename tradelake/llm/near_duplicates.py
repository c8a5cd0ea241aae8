"""Near-duplicate groups by ProbMinHash, banding and exact verification.

A document is its set of five-word shingles, however often each occurs.  Each
shingle is a Poisson process, all with the same rate; every arrival falls on a
random register, and a register keeps the shingle that reached it first.  A
process stops as soon as it is later than the slowest register, so most shingles
arrive once.  Two documents agree on a register with the probability Jaccard
similarity of their shingles, which for equal rates is that of the sets.

Documents that agree on a whole band of registers share a bucket.  Of any
bucket, every document is first compared with a few heads only, so the work is
linear in its size.  Where that leaves several groups in a bucket, each document
outside the largest is compared with the others, in blocks of bounded size, and
tried against the most similar ones of other groups: first one, then more and
more, until every pair that may be similar is in one group or was tried.  A
document's parity bits rule out pairs without their sets: as many bits differ as
shingles stand in one set only, or fewer.  So of many pages that are nearly
similar enough, hardly any pair is tried.  Pairs are verified on their exact shingle sets, and linked documents form a
group.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.components import components
from tradelake.llm.hashing import SLICE_BYTES, Words, mix, slices
from tradelake.llm.tables import map_arrow, read, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS
# Estimated similarities are off by about 0.04; pairs down to this far below are verified.
MARGIN = 0.12
# Bits of a document: whether the number of its shingles that fall on one is odd.
PARITY_BITS = 2048
# Documents of a bucket that all others are compared with.
HEADS = 2
SKETCH = ("signature", "parity", "size")
BLOCK_DOCUMENTS = 2_000
# How many times more partners a document is tried against in each further search.
PARTNERS_GROWTH = 8


def _distinct(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, and the row."""
    keys = (row.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    return keys & np.uint64((1 << 44) - 1), (keys >> np.uint64(44)).astype(np.int64)


def signatures(shingle: np.ndarray, row: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """For each row, the low 32 bits of the first shingle on each register."""
    earliest = np.full(rows * registers, np.inf)
    winner = np.zeros(rows * registers, np.uint32)
    time = np.zeros(len(shingle))
    step = 0
    while len(shingle):
        # Few processes left: draw several arrivals of each at once.
        draws = int(np.clip(65_536 // len(shingle), 1, 64))
        number = (np.arange(step, step + draws, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)
        random = mix(shingle[:, None] + number)
        gaps = -np.log(((random >> np.uint64(12)).astype(np.float64) + 1) / 2.0**52)
        arrival = time[:, None] + np.cumsum(gaps, axis=1)
        register = (mix(random) % np.uint64(registers)).astype(np.int64)
        place = (row[:, None] * registers + register).ravel()
        np.minimum.at(earliest, place, arrival.ravel())
        won = np.flatnonzero(earliest[place] == arrival.ravel())
        winner[place[won]] = shingle[won // draws].astype(np.uint32)
        time = arrival[:, -1]
        active = time < earliest.reshape(rows, registers).max(axis=1)[row]
        shingle, row, time = shingle[active], row[active], time[active]
        step += draws
    return winner.reshape(rows, registers)


def parities(shingle: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row, which bits an odd number of its distinct shingles falls on."""
    bits = np.sort(row * PARITY_BITS + (mix(shingle) % np.uint64(PARITY_BITS)).astype(np.int64))
    bits, count = np.unique(bits, return_counts=True)
    bits = bits[count % 2 == 1]
    out = np.zeros(rows * PARITY_BITS // 64, np.uint64)
    np.bitwise_or.at(out, bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64))
    return out.reshape(rows, -1)


def possible(parity: np.ndarray, size: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether pairs may be similar, by their parity bits and numbers of
    shingles.  No similar pair is ruled out."""
    unlike = np.bitwise_count(parity ^ others).sum(axis=-1, dtype=np.int64)
    return unlike <= (size + sizes) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", 4 * SLICE_BYTES):
        words = Words.of(part.column("text"))
        hashes, row = words.shingles(SHINGLE_WORDS)
        distinct, owner = _distinct(hashes, row)
        found = signatures(distinct, owner, part.num_rows, REGISTERS)
        parity = parities(distinct, owner, part.num_rows)
        size = np.bincount(owner, minlength=part.num_rows)
        # All words in order, as two sums with different weights of each place.
        place = np.arange(len(words.hash), dtype=np.uint64)
        place -= np.repeat(np.cumsum(words.count) - words.count, words.count).astype(np.uint64)
        content = np.zeros((part.num_rows, 2), np.uint64)
        for k, salt in enumerate((0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)):
            np.add.at(content[:, k], words.row, mix(words.hash ^ mix(place + np.uint64(salt))))
        kept = np.flatnonzero(words.count)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").take(pa.array(kept)),
                pa.array([x.tobytes() for x in content[kept]], pa.binary()),
                pa.array([x.tobytes() for x in found[kept]], pa.binary()),
                pa.array([x.tobytes() for x in parity[kept]], pa.binary()),
                pa.array(size[kept]),
            ],
            ["doc_id", "content", "signature", "parity", "size"],
        )


def _matrix(values: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            one, other = (
                [_matrix(batch.column(f"{side}{name}").to_pylist(), kind) for name, kind in (("signature", np.uint32), ("parity", np.uint64))]
                + [batch.column(f"{side}size").to_numpy()]
                for side in ("head_", "")
            )
            near = ((one[0] == other[0]).mean(axis=1) >= SIMILARITY - MARGIN) & possible(*one[1:], *other[1:])
            yield batch.select(["head", "doc"]).filter(pa.array(near))


def _across(group: pd.DataFrame, partners: int) -> pd.DataFrame:
    """For each document outside the largest component of a block, the most
    similar ones of other components, and whether any has more than these."""
    group = group.sort_values("doc", ignore_index=True)
    doc = group["doc"].to_numpy()
    signature, parity = _matrix(group["signature"], np.uint32), _matrix(group["parity"], np.uint64)
    shingles = group["size"].to_numpy()
    component, size = np.unique(group["component"], return_inverse=True, return_counts=True)[1:]
    pairs, more = [np.zeros((0, 2), np.int64)], False
    for at in np.flatnonzero(component != size.argmax()):
        alike = (signature == signature[at]).mean(axis=1)
        near = np.flatnonzero((alike >= SIMILARITY - MARGIN) & (component != component[at]))
        near = near[possible(parity[at], shingles[at], parity[near], shingles[near])]
        best = doc[near[np.argsort(-alike[near], kind="stable")[:partners]]]
        pairs.append(np.column_stack([np.minimum(best, doc[at]), np.maximum(best, doc[at])]))
        more |= len(near) > partners
    return pd.DataFrame(np.concatenate(pairs), columns=["head", "doc"]).assign(bucket=group["bucket"].iloc[0], more=more)


def banded(texts: DataFrame) -> DataFrame:
    """``bucket``, ``doc``, ``heads`` and ``members`` for each document and
    band that it shares with others."""
    width = 4 * BAND_ROWS
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    entries = texts.select("doc", "signature", band).select(
        F.xxhash64("band", F.expr(f"substring(signature, band * {width} + 1, {width})")).alias("bucket"), "doc"
    )
    # Most buckets of a group of copies get the same heads.
    heads = [F.min("doc"), *(F.min(F.struct(F.xxhash64("doc", F.lit(k)), "doc"))["doc"] for k in range(1, HEADS))]
    heads = entries.groupBy("bucket").agg(F.array_distinct(F.array(*heads)).alias("heads"), F.count("*").alias("members"))
    return entries.join(heads.where("members > 1"), "bucket")


def candidates(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (head, doc) of a bucket's heads and members that may be similar."""
    pairs = buckets.select(F.explode("heads").alias("head"), "doc").where("head <> doc")
    pairs = pairs.select(F.least("head", "doc").alias("head"), F.greatest("head", "doc").alias("doc")).distinct()
    heading = texts.select(F.col("doc").alias("head"), *(F.col(name).alias(f"head_{name}") for name in SKETCH))
    return map_arrow(pairs.join(texts, "doc").join(heading, "head"), _estimate, "head long, doc long")


def remaining_candidates(buckets: DataFrame, texts: DataFrame, grouped: DataFrame, partners: int) -> DataFrame:
    """Pairs (head, doc) across the groups that are left in a bucket, up to
    ``partners`` for a document, and whether its bucket has ``more``."""
    component = F.coalesce("component", "doc").alias("component")
    # With one member besides the heads, all pairs have been compared.  Both heads can be one document.
    rest = buckets.where(F.col("members") > F.size("heads") + 1).join(grouped.withColumnRenamed("node", "doc"), "doc", "left")
    rest = rest.select("bucket", "doc", component)
    split = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    split = split.where("low <> high").select("bucket", F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    blocks = (
        rest.join(split, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc", "component")
    )
    return (
        blocks.join(texts, "doc")
        .groupBy("bucket", "low", "high")
        .applyInPandas(lambda group: _across(group, partners), "head long, doc long, bucket long, more boolean")
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        hashes, row = Words.of(part.column("text")).shingles(SHINGLE_WORDS)
        shingle, row = _distinct(hashes, row)
        bounds = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
        packed = pa.ListArray.from_arrays(pa.array(bounds), pa.array(shingle.astype(np.uint32).view(np.int32)))
        yield pa.RecordBatch.from_arrays([part.column("doc"), packed], ["doc", "shingles"])


def shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc`` and ``shingles`` of the texts whose ``doc`` is wanted."""
    # The wanted ids grow with the corpus: never send them to all tasks.
    chosen = texts.join(wanted.select("doc").distinct().hint("merge"), "doc", "left_semi")
    return map_arrow(chosen.select("doc", "text"), _sets, "doc long, shingles array<int>")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of 0.8 or more."""
    heading = sets.select(F.col("doc").alias("head"), F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("shingles", "others"))
    return (
        pairs.join(sets, "doc")
        .join(heading, "head")
        .where(common >= SIMILARITY * (F.size("shingles") + F.size("others") - common))
        .select("head", "doc")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id`` of every document: the smallest id of the
    documents linked to it, itself if there are none.

    Documents with the same words in the same order are one text.  A null or
    empty text is like no other.  Rows with a null id are left out, rows that
    repeat an id are one document; other columns are not read.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, content binary, signature binary, parity binary, size long"
    sketches = stored(map_arrow(documents, _sketch, schema), "sketches")
    first = sketches.groupBy("content").agg(F.min(F.struct("doc_id", *SKETCH)).alias("first"))
    texts = stored(first.select("content", F.col("first.doc_id").alias("doc"), *(f"first.{x}" for x in SKETCH)), "texts")
    signed = texts.select("doc", *SKETCH)
    buckets = stored(banded(signed), "buckets")
    written = documents.select(F.col("doc_id").alias("doc"), "text")
    sets = stored(shingle_sets(written, buckets), "shingles")
    tried = stored(candidates(buckets, signed), "pairs")
    grouped = components(stored(verified(tried, sets), "links"))
    partners = 1
    while not buckets.isEmpty():
        found = stored(remaining_candidates(buckets, signed, grouped, partners), "found")
        pairs = found.select("head", "doc").distinct().join(tried, ["head", "doc"], "left_anti")
        pairs = stored(pairs, "pairs")
        tried = tried.unionByName(pairs)
        links = stored(verified(pairs, sets), "links")
        if not links.isEmpty():
            # The groups so far are links to their smallest members.
            grouped = components(links.unionByName(grouped.select(F.col("component").alias("head"), F.col("node").alias("doc"))))
        # Groups only grow, so a bucket without more pairs is done.
        buckets = stored(buckets.join(found.where("more").select("bucket").distinct(), "bucket", "left_semi"), "buckets")
        partners *= PARTNERS_GROWTH

    # Copies share the group of the first of them, which has the smallest id.
    group = texts.join(grouped.withColumnRenamed("node", "doc"), "doc", "left").select("content", F.coalesce("component", "doc").alias("group"))
    copies = sketches.select("doc_id", "content").join(group, "content").groupBy("doc_id").agg(F.min("group").alias("group"))
    return (
        documents.select("doc_id")
        .distinct()
        .join(copies, "doc_id", "left")
        .select("doc_id", F.coalesce("group", "doc_id").alias("group_id"))
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all ``documents``."""
    return near_duplicates(read(spark, folder, "documents"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those that have a near copy with a smaller id."""
    groups = near_duplicates(documents)
    later = groups.where("group_id <> doc_id").select("doc_id")
    return documents.join(later, "doc_id", "left_anti").select(documents.columns)
