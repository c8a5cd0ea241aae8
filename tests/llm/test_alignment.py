"""Alignment of two tokenizers against every pair of token ends."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradelake.llm import alignment, tokens

SCHEMA = "doc_id long, text string, n_a string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with white space, other scripts, control strings and the
    mark that one tokenizer uses for a space."""
    pick = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "the", "The", "running", " tokens", "é", "漢字", "😀", "<|endoftext|>", "</s>", "<0x41>", "\x00", "12", "'s", "!"]
    rows = ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(400)]
    odd = [None, "", " ", "a▁b", "a▁ b", "the same", "the same", "no" * 3_000, "long text of words " * 20_000]
    return dict(enumerate(rows + odd))


def _spans(ids, vocabulary):
    end, out = 0, []
    for k in ids:
        end += len(vocabulary[k])
        out.append((k, end))
    return out


@pytest.fixture(scope="module")
def expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokens.default_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.OTHER_TOKENIZER_FILE))
    byte_of = tokens._byte_of()
    a_bytes = {k: bytes(byte_of[c] for c in t) for t, k in first.get_vocab().items() if k != 50256}
    b_bytes = {k: bytes([int(t[3:-1], 16)]) if second.is_byte(k) else t.replace("▁", " ").encode() for k in range(32_000) for t in [second.id_to_piece(k)]}
    found, counts = {}, Counter()
    for doc, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(a_bytes[k] for k in a) != b"".join(b_bytes[k] for k in b) or b"".join(b_bytes[k] for k in b) != f" {text}".encode():
            a = b = []
        ends = dict((end, k) for k, end in _spans(b, b_bytes))
        links, groups, left, done = [], [], [], 0
        right = _spans(b, b_bytes)
        for k, end in _spans(a, a_bytes):
            left.append(str(k))
            if end in ends:
                links.append((k, ends[end]))
                groups.append(",".join(left) + "|" + ",".join(str(x) for x, at in right if done < at <= end) if len(right) < 5_000 else "")
                left, done = [], end
        counts.update(links)
        found[doc] = (len(a), len(b), links, ";".join(groups))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {
        doc: (a, b, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for doc, (a, b, links, groups) in found.items()
    }


def test_alignments_equal_brute_force(spark, texts, expected):
    documents = spark.createDataFrame([(k, v, "clashing name") for k, v in texts.items()], SCHEMA).repartition(3)
    found = alignment.aligned(documents).cache()
    scored = alignment.with_link_scores(found, alignment.link_counts(found).toPandas()).collect()
    assert len(scored) == len(texts)
    for r in scored:
        *numbers, groups = expected[r.doc_id]
        assert [r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum] == numbers, texts[r.doc_id]
        assert r.groups == groups or r.n_b >= 5_000
    found.unpersist()


def test_alignment_query_reads_all_documents(spark, tmp_path, expected, texts):
    documents = spark.createDataFrame([(k, v, "") for k, v in texts.items()], SCHEMA)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in alignment.document_alignments(spark, str(tmp_path)).collect()}
    assert rows.keys() == expected.keys()
    for doc, (a, _, links, *_, groups) in expected.items():
        digest = hashlib.sha256(groups.encode()).hexdigest() if a else ""
        assert rows[doc].n_groups == links and (rows[doc].groups_sha256 == digest or a >= 5_000)


def test_no_documents_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = alignment.aligned(empty)
    assert alignment.with_link_scores(found, alignment.link_counts(found).toPandas()).count() == 0
    twice = alignment.aligned(spark.createDataFrame([(1, "a text", ""), (1, "a text", "")], SCHEMA))
    twice = twice.where("links is null")
    assert [r["count"] for r in twice.groupBy("groups").agg(F.count("*").alias("count")).collect()] == [2]


def _aligned_here(texts: list[str]):
    """The batches that a task makes of the texts."""
    other = os.path.join(os.environ["TOKENIZER_DIR"], alignment.OTHER_TOKENIZER_FILE)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    return alignment._align(tokens.default_tokenizer(), other)(iter([batch]))


def test_a_task_keeps_little_of_many_different_words():
    """Of 60,000 words, made up for this test, it holds less than 200 bytes each."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=7)) for _ in range(60_000)]
    for _ in _aligned_here(["a word"]):
        pass  # both tokenizers are loaded now
    tracemalloc.start()
    try:
        made = _aligned_here(["a word", *(" ".join(words[k : k + 500]) for k in range(0, len(words), 500))])
        next(made)
        before, held = tracemalloc.get_traced_memory()[0], 0
        for batch in made:
            held = max(held, tracemalloc.get_traced_memory()[0] - before - batch.nbytes)
    finally:
        tracemalloc.stop()
    assert held < 200 * len(words)


def test_forgotten_pieces_change_nothing(monkeypatch, texts):
    def rows():
        return [x for batch in _aligned_here(list(texts.values()) * 30) for x in batch.to_pylist()]

    expected = rows()
    monkeypatch.setattr(alignment, "KNOWN_PIECES", 50)
    assert rows() == expected
