"""License scans against phrase search with regular expressions."""

import random
import re

from tradelake.llm import license_notices

SCHEMA = "doc_id long, text string, score string"
WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def test_phrases_equal_a_search_word_by_word(spark):
    """Made-up texts of license words in any order."""
    pick = random.Random(2)
    parts = ["MIT", "mit", "License", "license,", "apache", "General", "Public", "é", "x1", "\n", "-", ""]
    texts = {k: " ".join(pick.choices(parts, k=pick.randint(0, 80))) for k in range(300)} | {300: None, 301: "", 302: "mit license " * 40_000}
    rows = [(k, v, "clashing name") for k, v in texts.items()]
    found = {r.doc_id: r for r in license_notices.license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        places = [
            (k, label)
            for phrase, label in license_notices.PHRASES
            for k in range(len(words))
            if words[k] == phrase.split()[0] and words[k : k + len(phrase.split())] == phrase.split()
        ]
        r = found[doc]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_are_found_with_changes(spark):
    """Made-up texts around real license notices, one with words left out and put in."""
    notice = dict((len(text), text) for label, text in license_notices.NOTICES if label == "mit")
    long = notice[max(notice)].split()
    changed = " ".join(long[:12] + ["really"] + long[12:20] + long[22:])
    rows = [
        (1, f"Some words.\n{changed}. More words.", ""),
        (2, " ".join(long[:20]), ""),
        (3, "Text. Licensed under CC BY-NC 4.0.", ""),
        (4, "Licensed under CC BY 4.0. " * 500, ""),
        (5, "public domain and licensed under nothing", ""),
        (6, " ".join(reversed(long)), ""),
        (7, None, ""),
        (7, "under the MIT License", ""),
        (None, "MIT License", ""),
    ]
    found = [(r.doc_id, r.base_labels, r.labels) for r in license_notices.license_scan(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(
        [
            (1, "", "mit"), (2, "", ""), (3, "", "cc-by-nc"), (4, "", "cc-by"), (5, "", ""), (6, "", ""),
            (7, "", "mit"), (7, "mit", "mit"), (None, "mit", "mit"),
        ],
        key=str,
    )
    spans = license_notices.found_notices(spark.createDataFrame(rows[:1], SCHEMA)).where("score >= 0.8").collect()
    assert [(r.first_word, r.last_word) for r in spans] == [(2, len(re.findall(WORD, changed.lower())) + 1)]


def test_no_documents(spark):
    assert license_notices.license_scan(spark.createDataFrame([], SCHEMA)).count() == 0
