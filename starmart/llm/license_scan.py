"""Find licence notices by an exact set-similarity join of text blocks with licence templates.

A block is a stretch of a paragraph, so notices may be wrapped over several lines. It matches a
template when it holds at least 80% of the template's distinct words, is at most a quarter longer,
and names no other licence or version: the words that tell licences apart must all be there, and
no others of them.

Words are ordered by how often the whole corpus uses them, rarest first, and three filters leave
few paragraphs to search: a match shares one of the template's first words in that order (prefix),
has enough words (length), and finds its first common word early enough to reach the threshold
with what follows (position). None of them loses a match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.sources.tables import table_path

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Usual notices, long and short, by the label they give.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
]
THRESHOLD_PERCENT = 80

# Words that tell licences and their versions apart.
TELLING = (
    "mit apache bsd gnu gpl lgpl lesser affero mozilla creative cc public domain nc nd sa noncommercial noderivatives "
    "noderivs sharealike 1 2 3 4"
)


def _hashes(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = arrays.flat(texts)
    starts, ends, bounds = arrays.words(data, offsets, arrays.ALNUM)
    return data, starts, arrays.span_hashes(arrays.LOWER[data], starts, ends), bounds


def _template_words(templates: list[tuple[str, str]]) -> list[np.ndarray]:
    _, _, hashes, bounds = _hashes(pa.array([text for _, text in templates], pa.string()))
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def word_counts(documents: DataFrame, words: np.ndarray, text: str = "text") -> np.ndarray:
    """How often the corpus uses each of a few words (sorted hashes)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in arrays.chunks(batches, text):
            hashes = _hashes(batch.column(text))[2]
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            total += np.bincount(at[words[at] == hashes], minlength=len(words))
        yield pa.record_batch({"word": np.arange(len(words), dtype=np.int32), "n": total})

    found = documents.select(text).mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(words), np.int64)
    for row in found:
        out[row["word"]] = row["n"]
    return out


def scan(documents: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score, blocks) of every document.

    ``n_base`` counts the places of the PHRASES, ``first_word`` and ``last_word`` are the first
    and last of them. ``blocks`` lists the best stretch of each paragraph for every template that
    it matches, with its first word, label and the share of the template in it. ``labels`` joins
    both kinds, and ``score`` is the best share, or 1 where a phrase stands.

    Each row is scanned by itself: ids may be null or repeated. Null and empty texts have no
    words, labels or places, and score 0.
    """
    sets = _template_words(templates)
    vocabulary = np.unique(np.concatenate(sets))
    counts = word_counts(documents, vocabulary, text)
    order = np.lexsort((vocabulary, counts))
    ranked = [[int(w) for w in vocabulary[order] if w in s] for s in sets]
    needed = [-(-percent * len(s) // 100) for s in ranked]
    widths = (np.diff(_hashes(pa.array([text for _, text in templates], pa.string()))[3]) * 5 // 4).tolist()
    telling = set(_hashes(pa.array([TELLING]))[2].tolist())
    starters = np.unique(np.array([w for s, n in zip(ranked, needed) for w in s[: len(s) - n + 1]], np.uint64))
    _, _, words, bounds = _hashes(pa.array(list(PHRASES), pa.string()))
    phrases = [(label, b - a, arrays.word_windows(words[a:b], int(b - a))[0]) for label, a, b in zip(PHRASES.values(), bounds, bounds[1:])]

    def notices(block: list[int]) -> Iterator[tuple[int, str, float]]:
        """The best stretch of a paragraph for each template that it matches: first word, label, share."""
        held = set(block)
        for (label, _), words, least, width in zip(templates, ranked, needed, widths):
            first = next((i for i, w in enumerate(words) if w in held), len(words))
            if len(held) < least or len(words) - first < least or sum(w in held for w in words) < least:
                continue
            wanted, named, seen, best, places = set(words), telling & set(words), Counter(), (0, 0), []
            if not named <= held:
                continue
            for place, word in enumerate(block):
                if word in wanted:
                    places.append(place)
                    seen[word] += 1
                    while places[0] <= place - width:
                        seen[block[places.pop(0)]] -= 1
                    if all(seen[w] for w in named):
                        best = max(best, (sum(n > 0 for n in seen.values()), -places[0]))
                elif word in telling:  # another licence or version
                    seen, places = Counter(), []
            if best[0] >= least:
                yield -best[1], label, best[0] / len(words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            data, starts, hashes, bounds = _hashes(batch.column("text"))
            found: list[list[tuple[int, str]]] = [[] for _ in range(batch.num_rows)]
            blocks: list[list[dict]] = [[] for _ in found]
            for label, size, phrase in phrases:
                places = np.flatnonzero((arrays.word_windows(hashes, int(size)) == phrase) & arrays.starts_of_windows(bounds, int(size))[: max(0, len(hashes) - size + 1)])
                for place, row in zip(places.tolist(), (np.searchsorted(bounds, places, "right") - 1).tolist()):
                    found[row].append((place - int(bounds[row]), label))
            at = np.minimum(np.searchsorted(starters, hashes), len(starters) - 1)
            places = np.flatnonzero(starters[at] == hashes)

            # A paragraph starts with a text and after a line without words.
            after = np.searchsorted(starts, np.flatnonzero(data == 0x0A))
            edges = np.union1d(after[1:][after[1:] == after[:-1]], bounds)
            for held in np.unique(np.searchsorted(edges, places, "right") - 1):
                a, b = int(edges[held]), int(edges[held + 1])
                row = int(np.searchsorted(bounds, a, "right")) - 1
                blocks[row] += [{"word": a - int(bounds[row]) + word, "label": label, "share": share} for word, label, share in notices(hashes[a:b].tolist())]
            base = [sorted({label for _, label in x}) for x in found]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(bounds)), pa.array([len(x) for x in found], pa.int64()),
                pa.array([min(x)[0] if x else None for x in found], pa.int64()), pa.array([max(x)[0] if x else None for x in found], pa.int64()),
                pa.array([",".join(x) for x in base], pa.string()),
                pa.array([",".join(sorted({*x, *(y["label"] for y in z)})) for x, z in zip(base, blocks)], pa.string()),
                pa.array([1.0 if x else max((y["share"] for y in z), default=0.0) for x, z in zip(base, blocks)], pa.float64()),
                pa.array(blocks, pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))),
            ], ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        search, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "blocks array<struct<word: long, label: string, share: double>>"
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan(spark.read.parquet(table_path(root, "documents"))).withColumnRenamed("id", "doc_id").drop("blocks")
