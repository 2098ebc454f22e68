"""Operators on documents against brute force, exact round trips and rows worked out by hand.

All texts are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tradelake.llm import near_dedup, unigram
from tradelake.llm.license_scan import scan_licenses
from tradelake.llm.line_dedup import remove_repeated_lines
from tradelake.llm.mixing import mix
from tradelake.llm.near_dedup import drop_near_duplicates, near_duplicates
from tradelake.llm.token_counts import count_tokens
from tradelake.llm.toxicity import Automaton, Model, learn, score, weigh

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "a", "a ", " a", "  a   b  ", "\n\n a\n b\t c", "<s> x </s>", "日本 語 🎉🎉", "\x00a b", "x" * 5000, " " * 60 + "z"]
SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("part_shingles", [near_dedup.PART_SHINGLES, 2000, 600])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, part_shingles):
    """Also with parts so small that candidate groups are cut into several, down to single documents."""
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", part_shingles)
    rng = random.Random(5)
    texts = [None, "", "one two", "ONE two", "one two three"]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 40, 300]))]
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3])):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    for drifting in (100, 200):  # each copy differs a little from the one before, the last ones much from the first
        copy = [f"w{rng.randrange(5000)}" for _ in range(drifting)]
        for _ in range(12):
            copy[rng.randrange(drifting)] = copy[rng.randrange(drifting)] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert drop_near_duplicates(documents(spark, texts)).count() == len(set(group))


def test_near_duplicates_without_ids_and_with_repeated_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text, "x"), (3, text, "x"), (3, text, "x"), (4, text, "y")], "doc_id long, text string, component_id string")
    rows = sorted((str(r.doc_id), r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert rows == [("3", 3, True), ("3", 3, True), ("4", 3, False), ("None", None, True)]
    assert drop_near_duplicates(docs).count() == 2
    assert near_duplicates(docs.limit(0)).count() == 0


def test_later_passages_are_removed(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, None), (4, "q\nq\nq\nq\nq"), (None, "a\nb\nc\nz"), (5, ""), (6, "\n\n\n\n"), (7, "a\nb")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, _row string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs).collect()}
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: (None, 0), 4: ("q\nq\nq", 2), None: ("z", 3), 5: ("", 0), 6: ("\n\n\n\n", 0), 7: ("a\nb", 0)}


def without_repeats(texts):
    """Texts without the passages that an earlier one holds, found with plain loops."""
    words = lambda sentence: re.findall(r"(?:\S*\s*){1,12}", sentence) if len(sentence) > 100 else [sentence]
    sentences = lambda line: [p for s in re.split(r"(?<=[.!?] )", line) for p in words(s)] if len(line) > 100 else [line]
    seen, out = {}, []
    for doc, text in enumerate(texts):
        lines = [piece for line in text.split("\n") for piece in sentences(line + "\n")]
        worded = [i for i, line in enumerate(lines) if re.search(r"[^\W_]", line)]
        gone = set()
        for a, b, c in zip(worded, worded[1:], worded[2:]):
            where = seen.setdefault(tuple(lines[i].strip() for i in (a, b, c)), (doc, c))
            if where != (doc, c):
                gone.update(i for i in range(a, c + 1) if where[0] != doc or i > where[1])
        left = "".join(line for i, line in enumerate(lines) if i not in gone)
        out.append((left.removesuffix("\n"), len(gone)))
    return out


def test_repeated_passages_of_any_layout(spark):
    """Passages in one long line, code that shares only its brackets, and runs of equal lines."""
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(3000)}" + rng.choice(["", "", "", "", ".", "?"]) for _ in range(n))
    passage, note = words(80), "one\n\n}\ntwo\nthree\n"
    texts = [
        f"{words(5)}\n{passage}\n{words(5)}", f"{words(9)}\n{passage}\n{words(3)}", f"{words(60)}. {passage}. {words(40)}", passage,
        "f(x) {\n  a\n}\n\n\n", "g(y) {\n  b\n}\n\n\n", "c\n-\n-\n-\n-\nd", "same\n" * 9, note + "x", "y\n" + note, " " * 200 + "\n" + words(30), "  " + words(50) + "  ",
    ]
    found = [(r.text, r.removed_lines) for r in remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == without_repeats(texts)
    assert found[0][0] == texts[0] and len(found[1][0]) < 100 and found[3][0] == ""
    assert len(found[2][0].split()) < 125  # but for words at both ends of the passage
    assert [found[i][0] for i in (4, 5, 6)] == texts[4:7] and found[7][0] == "same\n" * 3


def test_one_id_with_two_texts_loses_none(spark):
    rows = [(1, "a b c d e f"), (1, "quite another text"), (1, "a b c d e f"), *[(None, "a b c d e f")] * 20]
    assert drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count() == 22


def test_licences_by_their_sentences(spark):
    texts = [
        "Some text.\nLicensed under the Apache License, Version 2.0.\nMore.", "Released under the MIT License.", "All rights reserved.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in it.\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.",
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.", "A driving licence is needed.", None, "",
    ]
    found = [r.licenses for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["Apache-2.0"], ["MIT"], ["all-rights-reserved"], ["MIT"], ["CC-BY-NC", "all-rights-reserved"], [], [], []]


def test_licence_notices_wrapped_as_in_files(spark):
    mit = """MIT License

Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
#
# 3. Neither the name of the copyright holder nor the names of its
#    contributors may be used to endorse or promote products derived from
#    this software without specific prior written permission."""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
    texts = [mit, bsd, gpl, apache, "This text is available under CC-BY-SA 4.0", "Copyright Some One\nReleased under the MIT License\nAll rights reserved"]
    found = [r.licenses for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["BSD-3-Clause"], ["GPL-3.0-or-later"], ["Apache-2.0"], ["CC-BY-SA"], ["MIT", "all-rights-reserved"]]


def test_every_notice_of_a_file_counts(spark):
    bsd2 = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    bsd3 = f"{bsd2}\n\nNeither the name of the holder may be used to endorse or promote products derived from this software."
    texts = {
        f"{bsd2}\n\nLicensed under the Apache License, Version 2.0.\n\n{bsd3}": ["BSD-3-Clause", "BSD-2-Clause", "Apache-2.0"],
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "// Copyright 2020 Some One\n// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "Released under the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
        "Released under the GPL v3.": ["GPL-3.0"],
        "Available under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"],
        "Available under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND"],
        "The source code is licensed under the GNU Affero General Public License v3.": ["AGPL"],
        "Licensed under the ISC License": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Distributed under the Eclipse Public License 2.0": ["EPL"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This is not licensed under the MIT License.": [],
    }
    found = [r.licenses for r in scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()]
    assert dict(zip(texts, found, strict=True)) == texts


def test_mixture_meets_its_targets(spark):
    rows = [(i, "word " * 9 + "word", ["en", "de"][i % 3 == 0], ["big", "small"][i % 10 == 0]) for i in range(4000)]
    mixed = mix(spark.createDataFrame(rows, SCHEMA), targets={"source": {"big": 0.5, "small": 0.5}}).toPandas()
    expected = (mixed.mean_repeats * mixed.tokens).groupby(mixed.source).sum()
    assert expected["big"] == pytest.approx(expected["small"], rel=0.01)
    assert mixed.probability.max() == pytest.approx(1)
    assert mixed.selected.mean() == pytest.approx(mixed.probability.mean(), abs=0.03)
    used = (mixed.repeats * mixed.tokens).groupby(mixed.source).sum()
    assert used["big"] == pytest.approx(used["small"], rel=0.05)
    nulls = spark.createDataFrame([(None, None, None, None), (1, "a", None, "s")], SCHEMA)
    assert mix(nulls).count() == 2
    assert mix(nulls.limit(0)).count() == 0


def test_one_stated_share_leaves_the_rest_to_the_others(spark):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randrange(5, 60), rng.choice(["en", "en", "de"]), rng.choice(["big"] * 8 + ["small", "third"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix(docs, targets={"source": {"small": 0.5}}, topic=F.lit("any")).toPandas()
    mixed["used"] = mixed.mean_repeats * mixed.tokens
    # The same fit in numpy: scale rows and columns in turn.
    tokens = mixed.pivot_table(index="source", columns="lang", values="tokens", aggfunc="sum")
    power = tokens.sum(axis=1) ** 0.8
    sources = power / power.drop("small").sum() * 0.5
    sources["small"] = 0.5
    languages = tokens.sum() ** 0.8 / (tokens.sum() ** 0.8).sum()
    weights = tokens.to_numpy().astype(float)
    for _ in range(100):
        weights *= (sources.to_numpy() / weights.sum(axis=1))[:, None]
        weights *= languages.to_numpy() / weights.sum(axis=0)
    used = mixed.pivot_table(index="source", columns="lang", values="used", aggfunc="sum").to_numpy()
    assert used / used.sum() == pytest.approx(weights, abs=0.002)
    for impossible in ({"source": {"small": 0.7, "big": 0.6}}, {"source": {"absent": 0.1}}, {"source": {"small": 0.5, "big": 0.2, "third": 0.1}}):
        with pytest.raises(ValueError, match="can't be met"):
            mix(docs, targets=impossible)


def test_a_rare_cell_does_not_thin_the_others(spark):
    rows = [(i, "word " * 99 + "word", "en", ["a", "b"][i % 2]) for i in range(3000)]
    for extra in ([], [(-1, "a short one", None, None)]):
        mixed = mix(spark.createDataFrame(rows + extra, SCHEMA)).toPandas()
        assert (mixed.repeats * mixed.tokens).sum() == pytest.approx(300_000, rel=0.03)
        assert mixed.selected.mean() > 0.95
    assert mixed.repeats[mixed.doc_id == -1].item() > 1
    half = mix(spark.createDataFrame(rows, SCHEMA), budget=150_000).toPandas()
    assert (half.repeats * half.tokens).sum() == pytest.approx(150_000, rel=0.1)


def test_token_counts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = count_tokens(documents(spark, ODD_TEXTS), MODEL, limit=100).orderBy("doc_id").collect()
    expected = [len(library.encode(t or "")) for t in ODD_TEXTS]
    assert [r.n_tokens for r in rows] == expected
    assert [r.over_limit for r in rows] == [n > 100 for n in expected]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD_TEXTS]


def test_unigram_paths_score_like_the_library():
    model = unigram.sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as data:
        model.ParseFromString(data.read())
    vocabulary = unigram.load_vocabulary(MODEL)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, s in zip(model.pieces, vocabulary.scores, strict=True):
        piece.score = float(s)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [t or "" for t in ODD_TEXTS] + ["The best segmentation of this sentence, isn't it?", "Überraschend schön &&&"]
    ids, counts = unigram.encode(texts, vocabulary)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        # Paths of equal score may differ, so the scores are compared.
        assert vocabulary.scores[own].sum() == pytest.approx(vocabulary.scores[library.encode(text)].sum(), rel=1e-5)
        assert unigram.decode(own, vocabulary) == text


def test_encoded_documents_keep_their_columns(spark):
    docs = documents(spark, ODD_TEXTS).withColumnRenamed("lang", "token_ids")
    rows = unigram.encode_documents(docs, unigram.load_vocabulary(MODEL)).orderBy("doc_id").collect()
    assert all(r.decodes_exactly for r in rows) and rows[0].token_ids == [] and rows[3].source == "s"


def test_automaton_finds_one_edit():
    automaton = Automaton({"idiot$": 1.0, "lowei": 1.0, "scum$": 1.0})
    found = {w: automaton.match(w) for w in ["idiot", "idiots", "idot", "idi0t", "iidiot", "idioten", "loweix", "scum", "scom", "", "x"]}
    assert found == {"idiot": 1, "idiots": 0.5, "idot": 0.5, "idi0t": 0.5, "iidiot": 0.5, "idioten": 0, "loweix": 1, "scum": 1, "scom": 0, "": 0, "x": 0}


def test_quoted_terms_weigh_less():
    matches = {"idiot": 1.0}
    assert weigh("you are an idiot", matches) == 1
    assert weigh('he wrote "idiot" there', matches) < weigh("the word idiot is old", matches) < 1


def test_toxicity_is_learned(spark):
    rng = random.Random(3)
    plain = lambda: [f"word{rng.randrange(300)}" for _ in range(30)]
    texts = [" ".join(plain() + ["blorg", "you"] * 2 if i % 5 == 0 else plain()) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400, 2)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scored = score(documents(spark, texts), learn(documents(spark, texts), labels)).toPandas()
    assert (scored.predicted == (scored.doc_id % 5 == 0)).all()
    assert score(documents(spark, [None, ""]), Model()).where("predicted = 0").count() == 2
    assert learn(documents(spark, texts), labels.limit(0)).terms == {}


def test_an_ordinary_word_leaves_other_misspellings_of_a_term(spark):
    rng = random.Random(3)
    plain = lambda: [f"word{rng.randrange(300)}" for _ in range(30)]
    texts = [" ".join(plain() + ["trash", "you"] * 2 if i % 5 == 0 else plain()) for i in range(400)]
    texts[1] += " crash"
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = learn(documents(spark, texts), labels)
    plainly, crash, spelled = (r.score for r in score(documents(spark, ["a b", "a crash", "a tr4sh"]), model).orderBy("doc_id").collect())
    assert crash == plainly < spelled


def test_columns_of_any_name_stay(spark):
    """Columns named like those that the operators work with keep their values."""
    names = ["_doc", "_order", "_row", "_mask", "_gone", "_copy", "doc", "copy", "draw", "language", "_source", "weight", "rate", "id", "keys"]
    docs = documents(spark, ["a\nb\nc", "a\nb\nc\nd", None])
    docs = docs.select("*", *[F.lit(f"own {name}").alias(name) for name in names])
    for work in (remove_repeated_lines, mix, drop_near_duplicates, lambda d: score(d, Model())):
        rows = work(docs).collect()
        assert rows and all(row[name] == f"own {name}" for row in rows for name in names)
