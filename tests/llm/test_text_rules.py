"""Quality rules, contamination, languages and licences on small made-up texts."""

from __future__ import annotations

import random
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from voucherlab.llm.contamination import find_contamination, tile, tile_by_length
from voucherlab.llm.host_quality import judge_quality
from voucherlab.llm.language import _vectors, fit_languages, identify_languages
from voucherlab.llm.licenses import NOTICES, find_licenses, fit_license_model
from voucherlab.sources.tables import table_path

from .conftest import WORD


def _measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    found = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    again = {k + i for k in range(len(words) - 4) if found[tuple(words[k : k + 5])] > 1 for i in range(5)}
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), failed


def test_quality_measures_match_plain_python(corpus, odd_texts):
    texts = [*odd_texts, "a # b * c $ | <d> && %", " ".join("abcdefgabcdefgh")]
    rows = judge_quality(corpus(texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {k: _measures(text) for k, text in enumerate(texts)}


def test_bad_hosts_take_good_documents_along(corpus):
    good, bad = " ".join(f"w{k}" for k in range(20)), "too short"
    documents = corpus([good] + [bad] * 30, source="bad").union(corpus([good] * 30, 100, source="good"))
    documents = documents.union(corpus([good, bad], 200, source="small")).union(corpus([good], 300, source=None))
    kept = {r.doc_id for r in judge_quality(documents).where("kept").collect()}
    assert kept == {*range(100, 130), 200, 300}
    assert judge_quality(documents.where("false")).count() == 0


def test_tiles_do_not_overlap_and_take_the_longest_first():
    item = list("abcdefghij")
    document = list("fghij-abcdefg-cdefgh")
    seeds = [(d, i) for i in range(8) for d in range(len(document) - 2) if item[i : i + 3] == document[d : d + 3]]
    import numpy as np

    tiles = tile(np.array([d for d, _ in seeds]), np.array([i for _, i in seeds]), 3)
    assert tiles == [(6, 0, 7), (2, 7, 3)]


def test_reordered_benchmark_passages_are_found(spark, corpus):
    rng = random.Random(2)
    item = [f"q{k}" for k in range(40)]
    other = " ".join(f"z{rng.random()}" for _ in range(200))
    texts = [
        f"{other} {' '.join(item)} {other}",
        f"{' '.join(item[20:]).upper()}. {other} {', '.join(item[:20])}",
        f"{other} {' '.join(item[:12])}",
        other,
        None,
        "",
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "q1 q2"), (None, "a b c d e f")], "item_id long, text string")
    for broadcast_bytes in (1, 1 << 20):
        rows = find_contamination(corpus(texts), benchmark, broadcast_bytes=broadcast_bytes).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in rows) == [(0, 1, 1.0, 1), (1, 1, 1.0, 2)]
    assert find_contamination(corpus(texts), benchmark.where("false")).count() == 0


def _greedy_tiles(document, item, seed):
    """Mark the longest match of unused words again and again; at equal length the first in the item, then in the document."""
    used_document, used_item, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(document)):
                n = 0
                while i + n < len(item) and d + n < len(document) and item[i + n] == document[d + n] and not {i + n} & used_item and not {d + n} & used_document:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < seed:
            return tiles
        tiles.append((d, i, n))
        used_document.update(range(d, d + n))
        used_item.update(range(i, i + n))


def test_both_ways_to_tile_match_plain_greedy_tiling():
    rng = random.Random(5)
    for _ in range(60):
        document, item = (rng.choices(range(rng.choice([1, 2, 4])), k=rng.randrange(3, 30)) for _ in range(2))
        expected = _greedy_tiles(document, item, 3)
        assert tile_by_length(*(np.array(x, np.uint64) + np.uint64(7) for x in (document, item)), 3) == expected
        seeds = [(d, i) for i in range(len(item) - 2) for d in range(len(document) - 2) if item[i : i + 3] == document[d : d + 3]]
        if seeds:
            assert tile(*(np.array(x) for x in zip(*seeds)), 3) == expected


def test_repetitive_texts_are_tiled_too(spark, corpus):
    texts = ["ha " * 20_000, "ha " * 250, "ha " * 100 + "x " + "ha " * 100, "ho " * 20_000, "ha hu " * 9_000, "ha " * 250]
    benchmark = spark.createDataFrame([(1, "ha " * 400), (2, "ha hu " * 100)], "item_id int, text string")
    expected = [(0, 1, 1.0, 1), (1, 1, 0.625, 1), (4, 2, 1.0, 1), (5, 1, 0.625, 1)]
    for broadcast_bytes in (1, 1 << 20):
        rows = find_contamination(corpus(texts), benchmark, broadcast_bytes=broadcast_bytes).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in rows) == expected


def test_large_benchmarks_are_found_by_a_join(corpus):
    rng = random.Random(6)
    passages = [" ".join(rng.choices([f"w{k}" for k in range(30)], k=rng.randrange(4, 40))) for _ in range(40)]
    texts = [" ".join(rng.sample(passages, 3)) for _ in range(40)] + passages[:5] * 2 + [None, ""]
    benchmark = corpus([*passages, passages[0], None]).withColumnRenamed("doc_id", "item_id")
    found = [sorted(map(tuple, find_contamination(corpus(texts), benchmark, broadcast_bytes=size).collect())) for size in (0, 1 << 20)]
    assert found[0] == found[1] and len(found[0]) > 100


def test_languages_of_held_out_texts(spark, data_root):
    documents = spark.read.parquet(table_path(f"{data_root}/sf0.01", "documents"))
    held_out = F.col("doc_id") % 4 == 0
    model = fit_languages(documents.where(~held_out), sample=300)
    rows = identify_languages(documents.where(held_out), model).join(documents, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_copies_of_a_text_count_once_for_the_centres(corpus):
    texts = ["the cat and the dog", "one more house", "rain on green hills"]
    model = fit_languages(corpus(texts[:1] * 50 + texts), clusters=1)
    centre = _vectors(pa.array(texts), model.idf).sum(axis=0)
    assert np.allclose(model.centres[0], centre / np.linalg.norm(centre), atol=1e-5)


def test_texts_without_letters_have_no_language(corpus):
    model = fit_languages(corpus(["the cat and the dog", "the one", None]).union(corpus(["der hund und die katze"], 9, lang="de")))
    rows = identify_languages(corpus([None, "", "12 !", "the dog", "und der"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_licences_are_named_and_other_text_is_left_alone(corpus, odd_texts):
    rng = random.Random(3)
    prose = ["\n".join(" ".join(rng.choices(["alpha", "beta", "work", "under", "of", "this", "is", "terms"], k=12)) for _ in range(20)) for _ in range(20)]
    notices = {"MIT": "Released under the MIT License.", "Apache": "Licensed under the Apache License, Version 2.0."}
    texts = [*odd_texts, *prose, *(f"Some words.\n{notice}\nMore words." for notice in notices.values())]
    documents = corpus(texts)
    rows = find_licenses(documents, fit_license_model(documents)).where("family <> 'unknown'").collect()
    first = len(texts) - len(notices)
    assert sorted((r.doc_id, r.paragraph, r.family) for r in rows) == [(first + k, 1, family) for k, family in enumerate(notices)]


def test_wrapped_licence_headers_are_one_notice_each(corpus):
    headers = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    }
    rng = random.Random(4)
    prose = [" ".join(rng.choices(["alpha", "beta", "work", "river", "of", "this", "is", "stone", "walks", "green"], k=12)) for _ in range(400)]
    texts, expected = ["\n".join(prose)], []
    for width in (40, 60, 72, 80):
        for family, header in headers.items():
            wrapped = textwrap.fill(header, width, initial_indent=" * ", subsequent_indent=" * ")
            for before in ("A title\n *\n", f"{prose[0]}\n{prose[1]}\n"):
                expected.append((len(texts), family))
                texts.append(f"{before}{wrapped}\n\n{prose[2]}")
    expected += [(len(texts), "MIT"), (len(texts), "Apache")]
    texts.append("Released under the MIT License.\nLicensed under the Apache License, Version 2.0.")
    documents = corpus(texts)
    rows = find_licenses(documents, fit_license_model(documents)).collect()
    assert sorted((r.doc_id, r.family) for r in rows) == sorted(expected)
    assert all(texts[r.doc_id].split("\n")[r.paragraph].startswith(" * ") for r in rows if r.doc_id < len(texts) - 1)


def _prose(seed):
    rng = random.Random(seed)
    words = ["alpha", "beta", "work", "river", "of", "this", "is", "stone", "walks", "green", "under", "the", "terms", "use"]
    return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(400))


def test_families_left_out_of_training_are_unknown(corpus):
    named = found = total = 0
    for family in ("Apache", "EPL", "ISC", "MPL"):
        others = {k: v for k, v in NOTICES.items() if k != family}
        model = fit_license_model(corpus([_prose(7)]), notices=others)
        rows = find_licenses(corpus(NOTICES[family]), model).collect()
        named += sum(r.family != "unknown" for r in rows)
        found += len({r.doc_id for r in rows})
        total += len(NOTICES[family])
    assert named == 0
    assert found >= 0.7 * total


def test_reworded_notices_are_named(corpus):
    reworded = {
        "This project is distributed under the terms of the MIT License, see the file for details.": "MIT",
        "The code is made available under the Apache License, Version 2.0 (the License).": "Apache",
        "All sources here are subject to the terms of the Mozilla Public License, v. 2.0, as stated.": "MPL",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.": "GPL",
        "These pictures are licensed under a Creative Commons Attribution 4.0 International License.": "Creative Commons",
        "Redistribution and use in source and binary forms are permitted provided that the following conditions are met": "BSD",
    }
    rows = find_licenses(corpus([*reworded, _prose(8)]), fit_license_model(corpus([_prose(9)]))).collect()
    assert sorted((r.doc_id, r.family) for r in rows) == list(enumerate(reworded.values()))


def test_no_labelled_text_means_no_language(corpus):
    model = fit_languages(corpus([]))
    assert identify_languages(corpus([]), model).count() == 0
    assert [(r.lang_pred, r.score) for r in identify_languages(corpus(["some words"]), model).collect()] == [("und", 0.0)]
