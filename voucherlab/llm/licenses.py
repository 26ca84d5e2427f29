"""Find licence notices with a trained classifier and confirm them with templates.

Text is classified by a sparse logistic regression over hashed single words and
word pairs. It learns licence families from their notices, written in several
ways, and ordinary text from lines of the corpus. Notices are often wrapped over
several lines, so a line that may belong to one is judged again together with its
neighbours in the paragraph. A family is only reported as such where its probability
passes a calibrated limit and the passage holds enough of one of the family's
templates; other licence-like text is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlab.llm.tables import id_and_text
from voucherlab.llm.wordhash import NOT_ALPHANUMERIC, split_words, text_slices
from voucherlab.sources.tables import table_path

# Customary short notices and opening sentences of widespread licences.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    "Creative Commons": [
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
OPENINGS = ["", "Copyright 2021 the authors.", "This file is part of the project.", "All content on this page:", "Note:"]

BUCKET_BITS = 14
UNKNOWN = "unknown"


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lines of all texts, lower-cased, and the text of each."""
    lines = pc.split_pattern(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), "\n")
    return lines.flatten(), pc.list_parent_indices(lines).to_numpy()


def _grams(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words and pairs of words of each line, as line and hash."""
    words = split_words(lines, NOT_ALPHANUMERIC)
    pairs, hashes = words.windows(2)
    return np.concatenate([words.text, words.text[pairs]]), np.concatenate([words.hash, hashes])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class LicenseModel:
    """Weights per bucket and class (ordinary text first), the probability limit, and the templates' word pairs with those that tell a family."""

    families: list[str]
    weights: np.ndarray
    intercept: np.ndarray
    limit: float
    templates: list[tuple[int, np.ndarray]]
    telling: list[np.ndarray]

    def probabilities(self, passage: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
        """Of each class, for ``count`` passages whose grams are given; each distinct gram counts once."""
        distinct = np.unique(passage << BUCKET_BITS | _bucket(hashes))
        passage, buckets = distinct >> BUCKET_BITS, distinct & (1 << BUCKET_BITS) - 1
        scores = np.stack([np.bincount(passage, w[buckets], count) for w in self.weights], axis=1)
        size = np.sqrt(np.maximum(np.bincount(passage, minlength=count), 1))[:, None]
        scores = np.exp(scores / size + self.intercept)
        return scores / scores.sum(axis=1, keepdims=True)


def _templates(notices: dict[str, list[str]]) -> list[tuple[int, np.ndarray]]:
    """The word pairs of each notice, with the number of its family in alphabetical order."""
    found = []
    for k, family in enumerate(sorted(notices), 1):
        for notice in notices[family]:
            _, hashes = split_words(pa.array([notice.lower()]), NOT_ALPHANUMERIC).windows(2)
            found.append((k, np.unique(hashes)))
    return found


def _telling(templates: list[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    """Which pairs of each template no other family has: they tell it from licences that are worded alike."""
    return [~np.isin(pairs, np.concatenate([np.empty(0, np.uint64), *(x for j, x in templates if j != k)])) for k, pairs in templates]


def _likeness(hashes: np.ndarray, model: LicenseModel, family: int) -> float:
    """The largest share of one of the family's templates among ``hashes``: of all its word pairs or of the telling ones, whichever is smaller."""
    found = 0.0
    for (k, pairs), telling in zip(model.templates, model.telling):
        if k == family:
            held = np.isin(pairs, hashes)
            found = max(found, min(float(held.mean()), float(held[telling].mean()) if telling.any() else 0.0))
    return found


def _is_ordinary(grams: np.ndarray, templates: list[tuple[int, np.ndarray]]) -> bool:
    """Whether a line neither holds half of a template nor is itself half made of one, as a line of a wrapped notice is."""
    size = max(len(grams) // 2, 1)
    return all(2 * np.isin(pairs, grams).sum() < min(len(pairs), size) for _, pairs in templates)


def _around(lines: np.ndarray, first: np.ndarray, begins: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of the passage around each of ``lines``: up to ``words`` words more on both sides, within its section.

    Line ``k`` has the words from ``first[k]`` on; ``begins`` is true where a section begins, and at the end.
    """
    borders = np.flatnonzero(begins)
    section = np.searchsorted(borders, lines, "right")
    start = np.searchsorted(first, first[lines] - words, "right") - 1
    end = np.searchsorted(first, first[lines + 1] + words)
    return np.maximum(start, borders[section - 1]), np.minimum(end, borders[section])


def _notices(lines: pa.Array, text: np.ndarray, model: LicenseModel, likeness: float) -> tuple[np.ndarray, ...]:
    """Line, family (0 if unknown), probability and likeness of each notice in the ``lines`` of several texts."""
    words = split_words(lines, NOT_ALPHANUMERIC)
    first, line = words.first, words.text
    blank = np.diff(first) == 0
    begins = np.ones(len(lines) + 1, bool)
    begins[1:-1] = blank[1:] | blank[:-1] | (text[1:] != text[:-1])
    at, pairs = replace(words, first=first[begins]).windows(2)
    inside = line[at] == line[at + 1]
    by_line = model.probabilities(np.concatenate([line, line[at[inside]]]), np.concatenate([words.hash, pairs[inside]]), len(lines))
    likely = np.flatnonzero((1 - by_line[:, 0] >= model.limit / 2) & ~blank)
    if not len(likely):
        return likely, likely, np.empty(0), np.empty(0)
    by_line = by_line[likely]

    def alike(start: np.ndarray, end: np.ndarray, kind: np.ndarray) -> np.ndarray:
        cuts = np.searchsorted(at, [first[start], first[end] - 1])
        return np.array([_likeness(pairs[i:j], model, k) for i, j, k in zip(*cuts, kind)])

    # A line that holds a notice of its own is not mixed with its neighbours.
    kind = 1 + np.argmax(by_line[:, 1:], axis=1)
    complete = likely[(1 - by_line[:, 0] >= model.limit) & (alike(likely, likely + 1, kind) >= likeness)]
    parted = begins.copy()
    parted[complete] = parted[complete + 1] = True
    reach = 1 + max(len(x) for _, x in model.templates)
    start, end = _around(likely, first, parted, reach)
    cuts = np.searchsorted(at, [first[start], first[end] - 1])
    grams = [np.concatenate([words.hash[a:b], pairs[i:j]]) for a, b, i, j in zip(first[start], first[end], *cuts)]
    by_passage = model.probabilities(np.repeat(np.arange(len(grams)), [len(x) for x in grams]), np.concatenate(grams), len(grams))
    kinds = np.stack([kind, 1 + np.argmax(by_passage[:, 1:], axis=1)])
    found = np.stack([alike(start, end, k) for k in kinds])
    better = np.argmax(found, axis=0), np.arange(len(likely))
    chance = 1 - np.minimum(by_line[:, 0], by_passage[:, 0])
    sure = chance >= model.limit
    likely, chance, found = likely[sure], chance[sure], found[better][sure]
    family = np.where(found >= likeness, kinds[better][sure], 0)

    # Lines near each other in a paragraph are one notice of each family named there.
    start, end = _around(likely, first, begins, reach)
    notice = np.cumsum(np.append(0, start[1:] >= end[:-1])[: len(likely)])
    groups, begin, group = np.unique(notice * (len(model.families) + 1) + family, return_index=True, return_inverse=True)
    most = np.zeros((2, len(groups)))
    np.maximum.at(most[0], group, chance)
    np.maximum.at(most[1], group, found)
    own = (family[begin] > 0) | ~np.isin(notice[begin], notice[family > 0])
    return likely[begin][own], family[begin][own], most[0][own], most[1][own]


def fit_license_model(documents: DataFrame, text_col: str = "text", sample: int = 4000, errors: float = 0.001, notices: dict[str, list[str]] = NOTICES) -> LicenseModel:
    """Train on the ``notices`` of each family and on about ``sample`` lines of the corpus as ordinary text.

    Lines are chosen by a hash; those that share half of their words with a template, or hold half of one, are left out.
    A fifth of the ordinary text is held out, and the probability limit is set so
    that at most a share of ``errors`` of it would pass as a licence.
    """
    spark = documents.sparkSession
    lines = documents.select(F.explode(F.split(F.lower(text_col), "\n")).alias("line")).where(F.col("line") != "")
    total = lines.count()
    place = F.xxhash64("line") / 2.0**64 + 0.5
    ordinary = sorted(r.line for r in lines.where(place < sample / max(total, 1)).distinct().limit(2 * sample).collect())
    families = sorted(notices)
    templates = _templates(notices)

    written = [(k, f"{opening} {notice}".lower()) for k, f in enumerate(families, 1) for notice in notices[f] for opening in OPENINGS]
    rows = written + [(0, line) for line in ordinary]
    line, hashes = _grams(pa.array([line for _, line in rows]))
    order = np.argsort(line, kind="stable")
    grams = np.split(hashes[order], np.cumsum(np.bincount(line, minlength=len(rows)))[:-1])
    usable = [(k, x) for (k, _), x in zip(rows, grams) if len(x) and (k or _is_ordinary(x, templates))]
    held = [x for i, (k, x) in enumerate(usable) if not k and i % 5 == 0]
    fitted = [(k, x) for i, (k, x) in enumerate(usable) if k or i % 5]

    def vector(x: np.ndarray):
        buckets = np.unique(_bucket(x))
        return Vectors.sparse(1 << BUCKET_BITS, buckets.tolist(), [len(buckets) ** -0.5] * len(buckets))

    licensed = sum(1 for k, _ in fitted if k)
    weight = max(1.0, (len(fitted) - licensed) / licensed)  # both kinds of text weigh the same
    training = spark.createDataFrame([(float(k), weight if k else 1.0, vector(x)) for k, x in fitted], ["label", "weight", "features"])
    classifier = LogisticRegression(maxIter=30, regParam=1e-4, standardization=False, family="multinomial", weightCol="weight")
    fit = classifier.fit(training.coalesce(4))
    model = LicenseModel(families, fit.coefficientMatrix.toArray(), np.array(fit.interceptVector), 0.5, templates, _telling(templates))
    if held:
        likely = [1 - model.probabilities(np.zeros(len(x), np.int64), x, 1)[0, 0] for x in held]
        model.limit = float(np.clip(np.quantile(likely, 1 - errors), 0.5, 0.95))
    return model


def find_licenses(documents: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text", likeness: float = 0.6) -> DataFrame:
    """Licence notices in every text, also those wrapped over several lines.

    Returns a row for each notice: the key, ``paragraph`` (the number of the first
    line that shows it, from 0), ``family``, ``probability`` (that it is a licence notice) and
    ``likeness`` (the largest share of a template of that family found in it, also of
    the word pairs that no other family has). The family is ``unknown`` if the likeness is
    below ``likeness``, so a licence that is only worded like a known one is not named. A notice ends at the
    latest with a line without words. Licence-like lines around a named notice are part
    of it; notices of different families are reported each. Null and empty texts have
    no notices; rows that repeat a key are reported each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for a, b in text_slices(batch["text"], 1 << 20):
                lines, text = _lines(batch["text"].slice(a, b - a))
                line, family, probability, found = _notices(lines, text, model, likeness)
                columns = {
                    "id": batch["id"].slice(a, b - a).take(pa.array(text[line])),
                    "paragraph": pa.array(line - np.searchsorted(text, text[line]), pa.int64()),
                    "family": pa.array([model.families[k - 1] if k else UNKNOWN for k in family], pa.string()),
                    "probability": probability,
                    "likeness": found,
                }
                yield pa.RecordBatch.from_pydict(columns)

    texts = id_and_text(documents, id_col, text_col)
    key_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {key_type}, paragraph long, family string, probability double, likeness double"
    return texts.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return find_licenses(documents, fit_license_model(documents))
