"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from velotide.llm import (contamination, language, licences, lines, near_duplicates, passages, pieces, quality,
                          sharding, topk)

WORDS = [f"w{i}" for i in range(300)] + ["Été", "É", "...", "b"]
TEXTS = "doc_id long, text string"
ODD = [(9000, None), (9001, ""), (9002, "  \n"), (9003, "lone"), (None, "no id"), (None, None)]


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _some(rng: random.Random, size: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(size)]


def _rows(frame) -> dict:
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


def _similar_texts() -> list[tuple[int, str]]:
    rng, rows = random.Random(5), []
    shared = _some(rng, 60)
    for _ in range(25):
        base = _some(rng, rng.choice([1, 3, 4, 5, 6, 12, 40, 90, 200, 400]))
        for _ in range(rng.randint(1, 7)):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 45))):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((3 * len(rows) + 1, " ".join(shared + words if rng.random() < 0.3 else words)))
    return rows + [(9000, None), (9001, ""), (9002, "  \n"), (9003, rows[0][1])]


def test_near_duplicates_equal_all_pairs(spark):
    rows = _similar_texts()
    sets = {}
    for key, text in rows:
        words = _words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[key] = ({tuple(words[i: i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = _rows(near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXTS)))
    assert found == {key: (len(sets[key]), group[key]) for key in sets}


def test_rows_without_a_key_link_others(spark):
    words = [f"w{i}" for i in range(76)]
    rows = [(1, " ".join(words[:60])), (None, " ".join(words[:68])), (2, " ".join(words))]  # 1 and 2 are not near enough
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 56, 1), (2, 72, 1), (None, 64, 1)]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    near, other, third = text + " end", "another text of some six words", "a third text of some seven words"
    rows = [(1, text), (1, text), (1, near), (2, text), (None, near), (3, other), (3, other), (3, "lone"), (None, third),
            (None, third), (4, ""), (4, ""), (5, ""), (6, None), (6, None)]
    frame = spark.createDataFrame(rows, TEXTS).withColumn("source", F.lit("an extra column"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, frame, "")
    assert kept.columns == frame.columns
    found = [(r["doc_id"], "group of 1" if r["text"] in (text, near) else r["text"]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, "group of 1"), (3, other), (3, "lone"), (None, third), (4, ""), (5, ""),
                                             (6, None)], key=str)


def test_repeated_passages_equal_all_windows(spark):
    rng, rows = random.Random(5), []
    known = [_some(rng, n) for n in (12, 13, 14, 30, 200)]
    for i in range(100):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(known)[rng.choice([0, 0, 1, 5]):] if rng.random() < 0.5 else _some(rng, rng.randint(0, 40))
        rows.append((1000 - 3 * i, rng.choice([" ", "  ", "\n "]).join(words)))
    rows += [(5000, None), (5001, ""), (5002, rows[3][1]), (5003, "a " * 40), (5004, "a " * 14)]
    very_long = " ".join(_some(rng, 200_000))  # words are read block by block
    rows += [(5005, very_long), (5006, very_long), (5007, very_long[:90_000] + "end"), (5008, rows[9][1]), (5009, "short " * 12)]
    first, wanted = {}, {}
    for key, text in sorted(rows):
        words, gone = _words(text), set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i: i + 13]), key) < key:
                gone |= set(range(i, i + 13))
        wanted[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert _rows(passages.remove_repeated_passages(spark.createDataFrame(rows, TEXTS).coalesce(1))) == wanted


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nb\nc\nd"), (4, "a\nb"), (5, "\n\n\n"), (6, "\n\n\n"), (7, None),
            (1, "a\nb\nc\nd"), (None, "q\nr\ns"), (8, "q\nr\ns\nt")]
    frame = spark.createDataFrame(rows, TEXTS).withColumn("removed", F.lit("an extra column"))
    found = sorted((tuple(r) for r in lines.remove_repeated_lines(frame, removed="removed").collect()), key=str)
    assert found == sorted([(1, "a\nb\nc\nd", 0), (1, "a\nb\nc\nd", 0), (2, "x\ny", 1), (3, "", 2), (4, "a\nb", 0),
                            (5, "\n\n\n", 0), (6, "\n\n\n", 0), (7, None, 0), (None, "q\nr\ns", 0), (8, "t", 1)], key=str)


def test_benchmark_words(spark):
    item = [f"t{i}" for i in range(15)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Short, item!"), (3, None), (4, "...")], "item_id long, text string")
    filler = " ".join(f"f{i}" for i in range(300))
    rows = [(1, "so: " + "-".join(item).upper() + " end"), (2, " ".join(item[:12])), (3, filler + " short ITEM"),
            (4, "short item"), (5, None), (6, ""), (7, " ".join(item[1:14]))]
    found = contamination.benchmark_hits(spark.createDataFrame(rows, TEXTS).withColumn("benchmark", F.lit(1)), items)
    b = F.col("benchmark")
    got = _rows(found.select("doc_id", b["n_words"], F.size(b["hit"]), b["items"], contamination.is_contaminated(b)))
    assert got == {1: (17, 15, ["1"], True), 2: (12, 0, [], False), 3: (302, 2, ["2"], False), 4: (2, 2, ["2"], True),
                   5: (0, 0, [], False), 6: (0, 0, [], False), 7: (13, 13, ["1"], True)}


def test_licences(spark):
    bsd = [licences.SENTENCES[i][0] for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    rows = [(1, "Some words\nReleased under the MIT License.\nmore"), (2, "\n".join(s.replace(" ", "\n", 3) + "." for s in bsd)),
            (3, " ".join(s + "." for s in bsd[:3])), (4, "A license of its own."), (5, None), (6, "nothing")]
    found = _rows(licences.find_licences(spark.createDataFrame(rows, TEXTS)).select("doc_id", "licences", "unknown"))
    assert found == {1: (["MIT"], False), 2: (["BSD-3-Clause"], False), 3: (["BSD-2-Clause"], False), 4: ([], True),
                     5: ([], False), 6: ([], False)}


MIT_FILE = """MIT License

Copyright (c) 2020 Some Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD_FILE = """Copyright (c) 2020, Some Holder Inc

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of Some Holder Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU_NOTICE = """    A program
    Copyright (C) 2020  Some Holder

    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU {} as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY.
"""


def test_own_sentences_need_no_usual_words(spark):
    sentences = {"beer": ["Buy me a beer!"], "wine": ["Trinken Sie\nWein, ÜBERALL."]}
    rules = [("Beerware", ["beer"]), ("Wine", ["wine"])]
    rows = [(1, "Hm. BUY me   a beer. Bye"), (2, "trinken sie wein, überall"), (3, "a beer"), (4, None), (5, "Copyright me")]
    found = _rows(licences.find_licences(spark.createDataFrame(rows, TEXTS), sentences=sentences, rules=rules)
                  .select("doc_id", "licences", "unknown"))
    assert found == {1: (["Beerware"], False), 2: (["Wine"], False), 3: ([], False), 4: ([], False), 5: ([], True)}
    assert licences.marking_words(["the license of x", "a license", "to be", ""]) in (["license", "to"], ["license", "be"])
    none = licences.find_licences(spark.createDataFrame(rows, TEXTS), sentences={}, rules=[])
    assert none.where("size(licences) > 0").count() == 0


def test_whole_licence_files_and_notices(spark):
    wanted = [
        ("MIT", MIT_FILE), ("MIT", MIT_FILE.removeprefix("MIT License\n\n")), ("MIT", MIT_FILE.replace("\n", "\r\n")),
        ("MIT", "".join(f" * {line}\n" for line in MIT_FILE.removeprefix("MIT License\n\n").split("\n"))),
        ("BSD-2-Clause", BSD_FILE), ("BSD-3-Clause", BSD_FILE + BSD_NAMES),
        ("GPL-3.0", GNU_NOTICE.format(":", "General Public License", ",", "3")),
        ("GPL-2.0", GNU_NOTICE.format(";", "General Public License", ";", "2")),
        ("LGPL-2.1", GNU_NOTICE.format(";", "Lesser General Public\n    License", ";", "2.1")),
        ("AGPL-3.0", GNU_NOTICE.format(":", "Affero General Public License", ",", "3")),
        ("GPL-3.0", "          GNU GENERAL PUBLIC LICENSE\n            Version 3, 29 June 2007\n\n Copyright (C) 2007"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy"),
        ("ISC", "Copyright 2020 Some Holder\n\nPermission to use, copy, modify, and/or distribute this software for any\n"
                "purpose with or without fee is hereby granted, provided that the above\ncopyright notice and this "
                "permission notice appear in all copies.\n"),
        ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS"),
        ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
        ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0\nimport os")]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wanted)], TEXTS)
    found = _rows(licences.find_licences(frame).select("doc_id", "licences", "unknown"))
    assert found == {i: ([licence], False) for i, (licence, _) in enumerate(wanted)}


def test_pieces_give_back_every_text(spark):
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    best = {}
    for spelled, score in zip(vocabulary.spelled, vocabulary.scores):
        best[spelled] = max(score, best.get(spelled, -np.inf))
    rng = random.Random(1)
    texts = ["".join(rng.choice('abcdethin  é in😀ñ日"\n▁') for _ in range(rng.randint(0, 30))) for _ in range(300)]
    ids, bounds = pieces.encode_texts(vocabulary, pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        raw, total = text.encode(), [0.0]
        for end in range(1, len(raw) + 1):  # every way to cut the text
            total.append(max(total[i] + best[raw[i:end]] for i in range(max(0, end - 50), end) if raw[i:end] in best))
        assert vocabulary.scores[ids[a:b]].sum() == pytest.approx(total[-1])
    rows = spark.createDataFrame(list(enumerate(texts)) + ODD, TEXTS)
    coded = rows.withColumn("ids", pieces.encode(spark, vocabulary, F.col("text")))
    back = coded.select("text", pieces.decode(spark, vocabulary, F.col("ids")).alias("back")).collect()
    assert [r["back"] for r in back] == [r["text"] for r in back]


def test_first_word_is_spelled_like_any_other(spark):
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = spark.createDataFrame([("house",), ("house house",), ("",)], "text string")
    first, both, empty = (r[0] for r in rows.select(pieces.encode(spark, vocabulary, F.col("text"))).collect())
    assert vocabulary.leading_space and both == first + first and empty == []


def test_forward_backward_equals_a_pass_word_by_word():
    rng = np.random.default_rng(0)
    scores, bounds, moves = rng.normal(size=(700, 3)) * 2, np.array([0, 0, 5, 5, 205, 206, 700]), rng.normal(size=(3, 3))
    scores -= scores.max(axis=1, keepdims=True)
    forward, backward = language.forward_backward(scores, bounds, moves)
    found, step = forward * backward, np.exp(moves)
    for a, b in zip(bounds, bounds[1:]):
        seen, ahead, behind = np.exp(scores[a:b]), [np.ones(3)], [np.ones(3)]
        for i in range(b - a):
            ahead.append((ahead[-1] / ahead[-1].sum()) @ step * seen[i])
            behind.append(step @ (seen[b - a - 1 - i] * behind[-1] / behind[-1].sum()))
        for i in range(b - a):
            wanted = ahead[i + 1] * behind[b - a - 1 - i]
            assert np.allclose(found[a + i] / found[a + i].sum(), wanted / wanted.sum())


def test_languages_of_any_size_are_drawn_by_chance(spark):
    place = language.draw_order(F.col("id"), F.lit(1 << 34))
    found = [r[0] / 2**74 for r in spark.range(200).select(place).collect()]
    assert 0 <= min(found) < 0.1 and 0.9 < max(found) < 1


def test_languages_and_quality_on_held_out_rows(spark, medium):
    documents = spark.read.parquet(medium + "/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = language.train(documents.where(~held))
    odd = spark.createDataFrame([(None,), ("",), ("12 ...",)], "text string")
    assert {tuple(r["l"]) for r in odd.select(language.identify(spark, model, F.col("text")).alias("l")).collect()} == {("und", 0.0)}
    right = documents.where(held).select((language.identify(spark, model, F.col("text"))["lang"] == F.col("lang")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.97
    labels = spark.read.parquet(medium + "/labels.parquet")
    judge = quality.train(documents, labels.where(~held))
    scored = (documents.join(labels.where(held), "doc_id").select("quality", quality.score(spark, judge, F.col("text")).alias("s")))
    good, bad = (scored.where(F.col("quality") == q).agg(F.avg("s")).first()[0] for q in (1, 0))
    assert good > 0.9 and bad < 0.5
    untrained = quality.train(documents, labels.limit(0))
    assert odd.select(quality.score(spark, untrained, F.col("text"))).distinct().collect() == [(0.5,)]


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(16)]
    table, fewer = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    assert np.ptp(np.bincount(table)) <= 1
    assert (table == fewer)[table != 15].mean() > 0.9
    rows = spark.createDataFrame(ODD, TEXTS).withColumn("Shard", F.lit(0))
    assert sharding.place(rows, ["doc_id"], names).columns == ["doc_id", "text", "shard"]
    assert sharding.place(rows, ["doc_id"], names).count() == len(ODD)


def test_top_k_equals_scoring_everything(spark):
    rng = np.random.default_rng(2)
    vectors = {int(i): rng.normal(size=8).round(1).tolist() for i in rng.permutation(400)}
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")]), (None, [1.0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = topk.top_k(frame, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors.items()}
    for query in range(0, 400, 20):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:7]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query) == [
            (n + 1, i, -score) for n, (score, i) in enumerate(best)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], TEXTS)
    items = spark.createDataFrame([], "item_id long, text string")
    for frame in (near_duplicates.near_duplicates(none), passages.remove_repeated_passages(none), lines.remove_repeated_lines(none),
                  licences.find_licences(none), contamination.benchmark_hits(none, items),
                  topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert frame.count() == 0
    assert language.train(none.withColumn("lang", F.lit("x"))).languages == ["und"]
