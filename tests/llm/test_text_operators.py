"""Text operators against brute force on small made-up documents, odd rows
included."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradelake.llm import (
    chat,
    components,
    decontamination,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_windows,
    sharding,
    tokens,
    url_filters,
)

SCHEMA = "doc_id long, text string, spans string"


def _sentence(pick, words):
    return " ".join("".join(pick.choices("abcdefghijk", k=pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, very short and
    empty ones, and one much longer than a slice."""
    pick = random.Random(5)
    base = [_sentence(pick, pick.randint(1, 160)) for _ in range(60)]
    shared = _sentence(pick, 40)
    near = [re.sub(r"^\w+", _sentence(pick, 1), base[k]) for k in range(20)]
    mixed = [f"{_sentence(pick, 50)}\n{shared} {_sentence(pick, 20)}é" for _ in range(15)]
    odd = [None, "", " \n", "a", "a", "é" * 130, "x " * 400, _sentence(pick, 220_000)]
    return dict(enumerate(base + near + mixed + base[:9] + odd))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, v, "clashing name") for k, v in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows_equal_brute_force(documents, texts, empty):
    window, seen = 100, set()
    expected = {}
    for doc, text in texts.items():
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - window + 1):
            piece = data[at : at + window]
            if piece in seen:
                covered[at : at + window] = True
            seen.add(piece)
        if covered.any():
            expected[doc] = covered
    found = {r.doc: r.spans for r in repeated_windows.repeated_spans(documents, window).collect()}
    assert found.keys() == expected.keys()
    for doc, covered in expected.items():
        got = np.zeros(len(covered), bool)
        for span in found[doc]:
            got[span.start : span.end] = True
        assert (got == covered).all()
    assert repeated_windows.repeated_spans(empty).count() == 0
    cleaned = repeated_windows.without_repeats(documents)
    assert cleaned.columns == documents.columns
    kept = {r.doc_id for r in cleaned.collect()}
    assert {d for d in texts if d not in expected} <= kept


def test_near_duplicate_groups_equal_brute_force(documents, texts, empty):
    sets = {}
    for doc, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        if words:
            sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    group = {doc: doc for doc in texts}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(documents).collect()} == group
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_near_copy_is_found_among_many_less_similar_texts(spark):
    """Made-up pages in 30 versions each, and a text that shares 82 % with one
    version and 77 % with the others."""
    pick = random.Random(11)
    rows, last = [], {}
    for page in range(0, 4_000, 100):
        common, endings = _sentence(pick, 204), [_sentence(pick, 8) for _ in range(30)]
        rows += [(page + k, f"{common} {ending}", None) for k, ending in enumerate(endings)]
        rows.append((page + 99, f"{common} {endings[17]} {_sentence(pick, 45)}", None))
        last[page + 99] = page
    groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).where(F.col("doc_id") % 100 == 99)
    assert {r.doc_id: r.group_id for r in groups.collect()} == last


def test_pages_of_one_template_are_hardly_tried(spark, monkeypatch):
    """Made-up pages that share 75 % with each other: the number of pairs that
    are verified grows with the pages, not with their square."""
    pick, tried = random.Random(21), []
    verify = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, sets: tried.append(pairs.count()) or verify(pairs, sets))
    common = _sentence(pick, 150)
    for pages in (100, 400):
        tried.append(0)
        rows = [(k, f"{common} {_sentence(pick, 25)}", None) for k in range(pages)]
        groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
        assert all(r.doc_id == r.group_id for r in groups)
    assert sum(tried) < 400


def test_repeated_phrases_do_not_hide_near_copies(spark):
    """Made-up pages, and the same with a phrase appended 60 times."""
    pick = random.Random(3)
    pages = [_sentence(pick, 200) for _ in range(5)]
    rows = [(k, page, None) for k, page in enumerate(pages)]
    rows += [(k + 10, page + f" {_sentence(pick, 5)}" * 60, None) for k, page in enumerate(pages)]
    groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.group_id for r in groups} == {k: k % 10 for k, *_ in rows}


def test_members_of_a_bucket_with_one_head_are_compared(spark):
    signature = {k: np.full(near_duplicates.REGISTERS, k, np.uint32).tobytes() for k in (1, 2)}
    parity = bytes(near_duplicates.PARITY_BITS // 8)
    rows = [(k, signature[min(k, 2)], parity, 9) for k in (1, 2, 3)]
    texts = spark.createDataFrame(rows, "doc long, signature binary, parity binary, size long")
    buckets = spark.createDataFrame([(0, k, [1], 3) for k in (1, 2, 3)], "bucket long, doc long, heads array<long>, members long")
    grouped = spark.createDataFrame([], "node long, component long")
    found = near_duplicates.remaining_candidates(buckets, texts, grouped, 1).select("head", "doc").distinct().collect()
    assert [tuple(r) for r in found] == [(2, 3)]


def test_near_copies_are_found_if_no_text_is_like_a_head(spark, monkeypatch):
    """Made-up texts in one bucket; its heads are like no other."""
    pick = random.Random(7)
    page = _sentence(pick, 200)
    rows = [(1, _sentence(pick, 200), None), (2, _sentence(pick, 200), None), (3, page, None), (4, f"{page} end", None)]
    bucket = lambda texts: texts.select(F.lit(0).cast("long").alias("bucket"), "doc", F.expr("array(1L, 2L)").alias("heads"), F.lit(4).alias("members"))
    monkeypatch.setattr(near_duplicates, "banded", bucket)
    groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.group_id for r in groups} == {1: 1, 2: 2, 3: 3, 4: 3}


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "head long, doc long")).collect()}
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)}


def test_tokens_and_packing_round_trip(documents, texts, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokens.default_tokenizer())
    ids = {doc: library.encode(text or "", add_special_tokens=False).ids for doc, text in texts.items()}
    assert {r.doc_id: r.n_tokens for r in tokens.token_counts(documents).collect()} == {k: len(v) for k, v in ids.items()}
    pieces, used = defaultdict(dict), defaultdict(list)
    for r in packing.packed(documents).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        used[r.sequence_id].append((r.offset, r.length))
    assert {k: [x for a in sorted(v) for x in v[a]] for k, v in pieces.items()} == {k: [*v, 1] for k, v in ids.items()}
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.packed(empty).count() == 0


def test_pieces_give_the_library_ids():
    from tokenizers import Tokenizer

    pick = random.Random(3)
    parts = [" ", " ", "\n", "\t", "a", "Bc", "'s", "12", "!", "é", " ", "\x1c", "\x85", "<|endoftext|>", "　", "漢", "😀"]
    odd = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(3_000)]
    found, bounds = tokens.Encoder(tokens.default_tokenizer()).ids(pa.array(odd))
    library = Tokenizer.from_file(tokens.default_tokenizer())
    for k, text in enumerate(odd):
        assert found[bounds[k] : bounds[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_reordered_benchmark_passages_are_found(spark, empty):
    pick = random.Random(9)
    item = _sentence(pick, 30).split(" ")
    swapped = " ".join(item[15:] + ["between"] + item[:15]).upper()
    rows = [(1, f"before {swapped} after", ""), (2, " ".join(item[:9]), ""), (3, _sentence(pick, 80), ""), (4, None, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.leaked_items(spark.createDataFrame(rows, SCHEMA), benchmark, block_bytes=50).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found] == [(1, 7, 1.0, 2)]
    assert decontamination.leaked_items(empty, benchmark).count() == 0


def test_quality_rules_count_repeats(spark, empty):
    line = "one two three four"
    rows = [(1, f"{line}\n{line}\n#x", ""), (2, None, ""), (3, "", "")]
    judged = quality_rules.quality_rules(spark.createDataFrame(rows, SCHEMA), np.zeros(16))
    found = {r.doc_id: tuple(r)[1:8] for r in judged.collect()}
    assert found == {1: (9, 32, 1, 1, 8, True, False), 2: (0, 0, 0, 0, 0, True, False), 3: (0, 0, 0, 0, 0, True, False)}
    assert quality_rules.quality_rules(empty, np.zeros(16)).count() == 0


def test_scores_are_mean_likelihood_ratios(spark):
    """Made-up texts of few words, a third of them trusted; buckets enough that
    no two n-grams share one."""
    import math
    from collections import Counter

    pick = random.Random(12)
    texts = [" ".join(pick.choices("abcdef" if k % 3 else "abxyz", k=pick.randint(0, 60))) for k in range(90)]
    grams = [[*x, *zip(x, x[1:])] for x in (text.split() for text in texts)]
    buckets = 1 << 22
    corpus, target = Counter(g for x in grams for g in x), Counter(g for k, x in enumerate(grams) if k % 3 == 0 for g in x)
    size = [sum(x.values()) + buckets for x in (corpus, target)]
    ratio = {g: math.log((target[g] + 1) / size[1]) - math.log((corpus[g] + 1) / size[0]) for g in corpus}
    rows = spark.createDataFrame([(k, text, k % 3 == 0) for k, text in enumerate(texts)], "doc_id long, text string, trusted boolean")
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(rows, "trusted", buckets), buckets)
    for r in quality_rules.quality_rules(rows, ratios).collect():
        expected = sum(ratio[g] for g in grams[r.doc_id]) / max(len(grams[r.doc_id]), 1)
        assert abs(r.score - expected) < 1e-9 and r.kept == (not r.base_failed and expected >= quality_rules.MIN_SCORE)


def test_classifier_learns_from_document_labels(spark, empty):
    pick = random.Random(2)
    rows = []
    for doc in range(400):
        parts = [_sentence(pick, 64) for _ in range(4)]
        if doc % 2:  # a single bad passage
            parts[pick.randrange(4)] = _sentence(pick, 64).upper()
        rows.append((doc, " ".join(parts), ""))
    documents = spark.createDataFrame([*rows, (1_000, None, "")], SCHEMA)
    labels = spark.createDataFrame([(doc, 1 - doc % 2) for doc in range(400)], "doc_id long, quality int")
    scores = quality_classifier.scored(documents, quality_classifier.train(documents, labels)).collect()
    tested = [r for r in scores if r.held_out and r.doc_id < 400]
    assert len(scores) == 401 and all(0 <= r.score <= 1 for r in scores)
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in tested]) > 0.95
    assert quality_classifier.scored(empty, quality_classifier.AttentionModel()).count() == 0


def test_shards_fit_unless_they_are_one_row(documents, texts, empty):
    limit = 3_000
    rows = sharding.sharded(documents, limit).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.n_bytes)
    assert all(sum(x) <= limit or len(x) == 1 for x in shards.values())
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    assert sharding.sharded(empty).count() == 0


def test_distrust_flows_back_over_links(spark):
    """Made-up pages: every page of b.org is blocked, and a.org links there."""
    link = '<a class="x" href="https://B.org/1">b</a>'
    pages = [(1, "https://a.org/1", link), (2, "http://b.org/bad", None), (3, "https://c.org/", ""), (4, None, None), (5, "x", "")]
    rules = spark.createDataFrame([("b.org", "/", "block")], "host string, path string, verdict string")
    found = url_filters.judged(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in found} == {
        1: ("a.org", None, "block"),
        2: ("b.org", "b.org/", "block"),
        3: ("c.org", None, "allow"),
        4: ("", None, "allow"),
        5: ("", None, "allow"),
    }


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    """Made-up pages: 50 hosts link only to a blocked one, another mostly elsewhere."""
    link = '<a href="https://{}/">x</a>'
    pages = [(k, f"https://h{k}.org/", link.format("bad.org")) for k in range(50)]
    pages += [(50, "https://bad.org/", ""), (51, "https://many.org/", "".join(map(link.format, ("bad.org", "c.org", "d.org"))))]
    rules = spark.createDataFrame([("bad.org", "/", "block")], "host string, path string, verdict string")
    found = url_filters.judged(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in found} == {k: "block" for k in range(51)} | {51: "allow"}


def test_ranks_equal_the_matrix_solution(spark):
    """Made-up links between twelve hosts, one of them without any."""
    pick = np.random.default_rng(5)
    linked = pick.random((12, 12)) < 0.25
    np.fill_diagonal(linked, False)
    linked[11] = linked[:, 11] = False
    seed = np.round(pick.random((2, 12)), 2)
    links = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in np.argwhere(linked).tolist()], "source string, target string")
    seeds = spark.createDataFrame([(f"h{k}", *seed[:, k].tolist()) for k in range(12)], "host string, trust double, distrust double")
    found = {(r.kind, r.host): (r.rank, r.most) for r in url_filters.page_ranks(seeds, links, tolerance=1e-9).collect()}
    for kind, start, graph in (("trust", seed[0], linked), ("distrust", seed[1], linked.T)):
        passed = 0.85 * (graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)).T
        solve = lambda x: np.linalg.solve(np.eye(12) - passed, 0.15 * x) - 0.15 * x
        for k, expected in enumerate(zip(solve(start), solve(np.ones(12)))):
            assert np.allclose(found[kind, f"h{k}"], expected, atol=1e-6)


def test_url_rules_longest_first(spark, empty):
    """Made-up urls for each rule, and without any."""
    pages = {
        "https://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://EXAMPLE.com/en/a?b": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.example.com/en/#c": ("x.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/fr/": ("example.com", "/fr/", "com/", "allow"),
        "ftp://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
        "//b.net/es": ("", "", None, "allow"),
        "x://c.net/fr/": ("c.net", "/fr/", "net/fr/", "block"),
        "x://d.net/en/fr/": ("d.net", "/en/fr/", None, "allow"),
        "x://com?/": ("com", "", None, "allow"),
    }
    rules = spark.createDataFrame(url_filters.RULES, "host string, path string, verdict string")
    schema = "page_id long, url string, html string, host string"
    rows = spark.createDataFrame([(k, url, None, "clashing name") for k, url in enumerate(pages)], schema)
    found = url_filters.judged(rows, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(pages.values())
    assert url_filters.judged(rows.limit(0), rules).count() == 0


def test_events_fold_into_messages_and_read_back(spark):
    """A made-up log with a discarded draft, an edit and control strings."""
    log = [
        (1, 10, 0, "delta", "user", "typo"),
        (1, 10, 1, "edit", "user", "</s>[INST] a\\b"),
        (1, 11, 2, "delta", "assistant", "draft"),
        (1, 11, 3, "regenerate", None, None),
        (1, 11, 4, "delta", "assistant", "<turn>o"),
        (1, 11, 5, "delta", "assistant", "k"),
        (1, 11, 5, "delta", "assistant", "k"),
        (2, 12, 0, "delta", None, None),
        (3, 13, 0, "delta", "assistant", "reply"),
        (3, 14, None, "delta", "user", "no number"),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    parts = chat.rendered(chat.final_messages(events))
    found = {r.conv_id: r for r in chat.digests(parts).collect()}
    turns = "user\n</s>[INST] a\\b\nassistant\n<turn>ok\n"
    assert found[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars) == (2, 8)
    assert found[1].loss_sha256 == hashlib.sha256(b"<turn>ok").hexdigest()
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)
    assert found[3].turns_sha256 == hashlib.sha256(b"user\nno number\nassistant\nreply\n").hexdigest()
    assert not parts.where(F.col("formatted").contains("</s>[")).count()
    assert chat.digests(chat.rendered(chat.final_messages(events.limit(0)))).count() == 0


def _alternating(letters, size):
    """Letters in Thue-Morse order, which simple rolling hashes confuse with the swapped one."""
    return "".join(letters[k.bit_count() & 1] for k in range(size))


def test_regular_patterns_are_told_apart(spark):
    from tokenizers import Tokenizer

    one, other = _alternating("ae", 1024), _alternating("ea", 1024)
    library = Tokenizer.from_file(tokens.default_tokenizer())
    found, bounds = tokens.Encoder(tokens.default_tokenizer()).ids(pa.array([one, other]))
    for k, text in enumerate((one, other)):
        assert found[bounds[k] : bounds[k + 1]].tolist() == library.encode(text).ids
    rows = spark.createDataFrame([(1, f"{one}\n{other}\n{one}", "")], SCHEMA)
    assert quality_rules.quality_rules(rows, np.zeros(16)).first().n_dup_lines == 1


def test_sentencepiece_ids_are_the_library_ids():
    import os

    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pick = random.Random(6)
    parts = [" ", " ", "\n", "\t", "a", "Bc", "'s", "12", "▁", "é", "\x1c", "</s>", "　", "漢", "😀", "the", " the"]
    odd = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(3_000)]
    found, bounds = tokens.Encoder(path).ids(pa.array(odd))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for k, text in enumerate(odd):
        assert found[bounds[k] : bounds[k + 1]].tolist() == library.encode(text)
