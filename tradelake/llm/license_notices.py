"""License scans: exact phrases, and notices found by diagonal voting.

All runs of a few words in a text are joined to the places where they stand in
known notices.  Matches of one notice at one distance between text and notice
lie on a diagonal; a few words more or less shift it, so neighbouring diagonals
are merged.  What they cover together decides whether the notice is there.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.hashing import SLICE_BYTES, Words, slices, text_bytes
from tradelake.llm.tables import map_arrow, read

PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Label and text of short notices, and first paragraphs of long ones.
NOTICES = (
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache", "licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "licensed under the GNU General Public License, version 2"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

GRAM_WORDS = 3
# The share of a notice's words that a text must hold.
MIN_SCORE = 0.8
# Diagonals merge if they are as many words apart as a notice has, by this number, or fewer.
SHIFT = 4

_BETWEEN = np.zeros(256, bool)
_BETWEEN[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def lower_words(column: pa.Array) -> Words:
    """Runs of letters, digits and characters outside ASCII, A-Z lower-cased."""
    data, offsets = text_bytes(column)
    capital = (data >= 0x41) & (data <= 0x5A)
    return Words(data + (capital.view(np.uint8) << 5), offsets, _BETWEEN)


def _phrase_places(words: Words, phrases: list[np.ndarray]) -> list[np.ndarray]:
    """For each phrase, given as word hashes, the words where it begins."""
    places = []
    for phrase in phrases:
        at = np.flatnonzero(words.hash == phrase[0])
        at = at[at + len(phrase) <= len(words.hash)]
        for k in range(1, len(phrase)):
            at = at[(words.hash[at + k] == phrase[k]) & (words.row[at + k] == words.row[at])]
        places.append(at)
    return places


def phrase_counts(documents: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """``doc_id``, ``n_words``, and of the places where a phrase stands their
    number ``n_base``, the first and last word, and their labels as an array.
    A null or empty text has no words."""
    wanted = [lower_words(pa.array([phrase])).hash for phrase, _ in phrases]
    names = np.array([label for _, label in phrases])
    schema = "n_words long, n_base long, first_word long, last_word long, base array<string>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 2 * SLICE_BYTES):
            words, rows = lower_words(part.column("text")), part.num_rows
            places = _phrase_places(words, wanted)
            at, which = np.concatenate(places), np.repeat(np.arange(len(places)), list(map(len, places)))
            row = words.row[at]
            place = at - (np.cumsum(words.count) - words.count)[row]
            number = np.bincount(row, minlength=rows)
            first, last = np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
            np.minimum.at(first, row, place)
            np.maximum.at(last, row, place)
            labels = [[] for _ in range(rows)]
            for n, k in np.unique(np.column_stack([row, which]), axis=0).tolist():
                labels[n].append(str(names[k]))
            none = number == 0
            columns = [pa.array(words.count), pa.array(number), pa.array(first, mask=none), pa.array(last, mask=none)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns, pa.array(labels, pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base"],
            )

    inputs = documents.select("doc_id", "text")
    return map_arrow(inputs, count, f"doc_id {inputs.schema['doc_id'].dataType.simpleString()}, {schema}")


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        words = lower_words(part.column("text"))
        grams, whole = words.runs(GRAM_WORDS)
        at = np.flatnonzero(whole)
        row = words.row[at]
        place = at - (np.cumsum(words.count) - words.count)[row]
        ids = part.column("doc_id").take(pa.array(row))
        yield pa.RecordBatch.from_arrays([ids, pa.array(place), pa.array(grams[at].view(np.int64))], ["doc_id", "word", "gram"])


def notice_grams(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """Where each run of words stands in the notices."""
    rows = []
    for number, (label, text) in enumerate(notices):
        words = lower_words(pa.array([text]))
        grams, whole = words.runs(GRAM_WORDS)
        rows += [(number, label, len(words.hash), k, gram) for k, gram in enumerate(grams[whole].view(np.int64).tolist())]
    return spark.createDataFrame(rows, "notice int, label string, size int, place long, gram long")


def found_notices(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Spans of the texts that hold runs of words from a notice: ``doc_id``,
    ``label``, first and last word, and ``score``, the share of the notice's
    words that stand there, in runs and near their order."""
    inputs = documents.where("doc_id is not null").select("doc_id", "text")
    kind = inputs.schema["doc_id"].dataType.simpleString()
    grams = map_arrow(inputs, _grams, f"doc_id {kind}, word long, gram long")
    # As many rows as the given notices have words.
    matches = grams.join(F.broadcast(notice_grams(documents.sparkSession, notices)), "gram")
    key = ["doc_id", "notice", "label", "size"]
    diagonals = matches.groupBy(*key, (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.min("word").alias("first"), F.max("word").alias("last"), F.collect_set("place").alias("places")
    )
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.col("size") / SHIFT
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("span", F.sum("apart").over(order))
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_set("places")), lambda x: F.sequence(x, x + GRAM_WORDS - 1))))
    return (
        merged.groupBy(*key, "span")
        .agg(F.min("first").alias("first_word"), (F.max("last") + GRAM_WORDS - 1).alias("last_word"), F.size(covered).alias("covered"))
        .select("doc_id", "label", "first_word", "last_word", (F.col("covered") / F.col("size")).alias("score"))
    )


def license_scan(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row a document: its ``PHRASES`` as in ``phrase_counts``, their
    labels (``base_labels``), these and the labels of all notices that are
    there (``labels``), and ``score``, how much of any notice is there.

    Labels are distinct, sorted and joined by commas.  A null or empty text has
    none and score 0.  Rows that repeat an id are counted each, and get the
    notices of all of them; other columns are not read.
    """
    found = found_notices(documents, notices)
    found = found.groupBy("doc_id").agg(
        F.max("score").alias("score"), F.collect_set(F.when(F.col("score") >= MIN_SCORE, F.col("label"))).alias("more")
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    both = F.concat("base", F.coalesce("more", F.array().cast("array<string>")))
    return (
        phrase_counts(documents)
        .join(found, "doc_id", "left")
        .select(
            "doc_id", "n_words", "n_base", "first_word", "last_word",
            joined(F.col("base")).alias("base_labels"), joined(both).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all ``documents``."""
    return license_scan(read(spark, folder, "documents"))
