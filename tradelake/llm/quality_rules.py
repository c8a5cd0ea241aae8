"""Quality rules: repetition counts and a likelihood ratio of hashed n-grams.

Two multinomials over hashed words and word pairs are counted, one from
trusted documents and one from the whole corpus.  A document's score is the
mean log-likelihood ratio of its n-grams, so long and short documents compare,
and one fixed threshold decides about every document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.hashing import Words, hash_ranges, keyed, occurrences, slices
from tradelake.llm.tables import map_arrow, read

BUCKETS = 1 << 16
MIN_SCORE = -0.125
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The most documents that the trusted counts are taken from.
TRUSTED_DOCUMENTS = 100_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _ngrams(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and every pair of neighbouring words."""
    pairs, whole = words.runs(2)
    hashes = np.concatenate([words.hash, pairs[whole]])
    row = np.concatenate([words.row, words.row[whole]])
    return (hashes % np.uint64(buckets)).astype(np.int64), row


def ngram_counts(documents: DataFrame, trusted: str, buckets: int = BUCKETS) -> DataFrame:
    """Occurrences of each n-gram bucket in all documents (``corpus``) and in
    those whose boolean column ``trusted`` is true (``target``).

    Every task sends one row a bucket at most, however large its share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, buckets), np.int64)
        for part in slices(batches, "text"):
            bucket, row = _ngrams(Words.of(part.column("text")), buckets)
            chosen = part.column("trusted").fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
            totals[0] += np.bincount(bucket, minlength=buckets)
            totals[1] += np.bincount(bucket[chosen[row]], minlength=buckets)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], ["bucket", "corpus", "target"]
        )

    inputs = documents.select("text", F.col(trusted).alias("trusted"))
    partial = map_arrow(inputs, count, "bucket long, corpus long, target long")
    return partial.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log of trusted over corpus probability for each bucket, add-one
    smoothed.  ``buckets`` bounds what reaches the driver."""
    found = counts.toPandas()
    totals = np.ones((2, buckets))
    totals[0, found["bucket"]] += found["corpus"]
    totals[1, found["bucket"]] += found["target"]
    share = totals / totals.sum(axis=1, keepdims=True)
    return np.log(share[1]) - np.log(share[0])


def _measures(part: pa.RecordBatch, ratios: np.ndarray) -> list[np.ndarray]:
    words = Words.of(part.column("text"))
    data, offsets, rows = words.data, words.offsets, part.num_rows

    def per_row(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(values, out=sums[1:])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.start] += 1
    edges[words.end] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    chars = per_row(inside & ((data & 0xC0) != 0x80))

    newlines = np.flatnonzero(data == 0x0A)
    line_start = np.unique(np.concatenate([offsets[:-1], newlines + 1]))
    line_start = line_start[line_start < len(data)]
    line_start = line_start[data[line_start] != 0x0A]
    ends = np.unique(np.concatenate([offsets[1:], newlines]))
    line_end = ends[np.searchsorted(ends, line_start, side="right")]
    worded = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_row = np.searchsorted(offsets, line_start, side="right") - 1
    _, first = occurrences(keyed(hash_ranges(data, line_start, line_end), line_row))
    dup_lines = np.bincount(line_row[~first], minlength=rows)

    triples, whole = words.runs(3)
    at = np.flatnonzero(whole)
    count, _ = occurrences(keyed(triples[at], words.row[at]))
    repeated = np.zeros(len(words.hash) + 3, bool)
    for k in range(3):
        repeated[at[count > 1] + k] = True
    repeat_words = np.bincount(words.row, weights=repeated[: len(words.row)], minlength=rows).astype(np.int64)

    bucket, row = _ngrams(words, len(ratios))
    total = np.bincount(row, weights=ratios[bucket], minlength=rows)
    score = total / np.maximum(np.bincount(row, minlength=rows), 1)
    return [words.count.astype(np.int64), chars, per_row(_SYMBOL[data]), dup_lines, repeat_words, score]


def quality_rules(documents: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """One row a document: its counts, its score, and whether it is kept.

    ``base_failed`` marks documents of under 50 words or with over half of
    their words in repeated three-word windows; ``kept`` is false for them and
    for scores under ``min_score``.  A null or empty text has no words, score 0
    and fails.  Repeated rows are judged each; other columns are not read.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, _measures(part, ratios))], ["doc_id", *names]
            )

    inputs = documents.select("doc_id", "text")
    schema = f"doc_id {inputs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(
        f"{name} {'double' if name == 'score' else 'long'}" for name in names
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return map_arrow(inputs, judge, schema).select(
        "doc_id", *names[:5], failed.alias("base_failed"), (~failed & (F.col("score") >= min_score)).alias("kept"), "score"
    )


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good and not toxic: all, or ``limit`` of them
    chosen by a hash of the id."""
    good = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``documents`` against those that ``labels`` marks as good."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    good = F.broadcast(trusted_ids(read(spark, folder, "labels")).withColumn("trusted", F.lit(True)))
    marked = documents.join(good, "doc_id", "left")
    return quality_rules(documents, log_ratios(ngram_counts(marked, "trusted")))
