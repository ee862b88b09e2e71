"""Corpus operators against their vocabularies' libraries and brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from riskloom.llm import chat, language, licenses, near_copies, neighbours, packing, pieces, quality, spot_signatures, token_counts
from riskloom.llm.bpe import tokenizer_path
from riskloom.llm.bpe import token_counts as counter
from riskloom.llm.bpe import word_tokens
from riskloom.llm.words import shingle_hashes, word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, length string"
ODD = [None, "", "  ", "a\n\nb<|endoftext|>\n c", "ΑΣ ςσ", "x\x1cy", "naïve é", "数字 １２ the's", "🙂🙂 ok", "Word, word. WORD"]


def _docs(spark, texts, langs=None):
    """Documents with two columns that operators also use as names of their own."""
    rows = [(i, t, langs[i] if langs else None, None, len(t) if t else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _prose(seed, n, words="alpha beta gamma delta the of river stone cloud light green house"):
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) + str(draw.randint(0, 60)) for _ in range(n))


def _best_fit(lengths, capacity):
    """Sequences that best-fit-decreasing opens, one piece after another."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


def test_ids_and_counts_equal_the_library():
    words, counts = word_tokens(tokenizer_path("word_bpe_49k.json")), counter(tokenizer_path("byte_bpe_50k.json"))
    draw = random.Random(1)
    made = ["".join(draw.choice("ab eé'\n\t 1!<|>Σß\xa0中🙂") for _ in range(draw.randint(1, 30))) for _ in range(2000)]
    for text in [*filter(None, ODD), *made]:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == words.library.encode(text, add_special_tokens=False).ids
        assert counts.count(text) == len(counts.library.encode(text, add_special_tokens=False).ids)


def test_token_counts_of_odd_rows(spark):
    rows = token_counts.count_tokens(_docs(spark, ODD)).orderBy("doc_id").collect()
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in ODD]
    assert rows[0]["n_tokens"] == 0 and not rows[0]["over_limit"]
    assert token_counts.count_tokens(_docs(spark, [])).count() == 0


def test_packing_fills_sequences_without_gaps(spark):
    texts = [*ODD, *[_prose(i, 5 + 37 * i % 400) for i in range(60)], "same text", "same text"]
    path = tokenizer_path("word_bpe_49k.json")
    cut = packing.tokenized_pieces(_docs(spark, texts), path, 128, with_ids=True)
    placed = packing.pack_pieces(cut, 128)
    rows = placed.toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    total, used = rows["length"].sum(), rows["sequence_id"].nunique()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 128 and used == _best_fit(rows["length"], 128)
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        assert b"".join(own["ids"]) == word_tokens(path).ids(texts[doc_id]) + packing.SEPARATOR
    assert packing.packed_sequences(placed).agg({"n_tokens": "sum"}).first()[0] == total
    assert packing.pack_documents(_docs(spark, [])).count() == 0


def test_pieces_equal_the_library_for_any_chunks(spark):
    draw = random.Random(3)
    parts = ["the", " ", "ing", "aaaa", "==", "\n", "é", "中", "9", "  ", "🙂", "tion"]
    texts = [*ODD, "a" * 300, " " * 200, *["".join(draw.choice(parts) for _ in range(100)) for _ in range(60)]]
    library = pieces.piece_codec(tokenizer_path("piece_bpe_32k.model")).library
    rows = pieces.decode_documents(pieces.encode_documents(_docs(spark, texts), size=64)).toPandas().sort_values(["doc_id", "chunk"])
    assert rows["doc_id"].nunique() == len(texts)
    for doc_id, own in rows.groupby("doc_id"):
        assert [i for ids in own["ids"] for i in ids] == library.encode(texts[doc_id] or "")
        assert "".join(own["text"]) == (texts[doc_id] or "")


def test_near_copies_equal_brute_force(spark):
    base = [_prose(i, 150) for i in range(12)]
    edited = [t.replace(t.split()[70], "changed", 1) for t in base[:6]]
    texts = [*base, *edited, base[0], base[0].upper(), "two words", "two words", None, "", "!!!", *[_prose(90, 20) + " " + t for t in base[8:]]]
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(_docs(spark, texts)).collect()}
    sets = [set(shingle_hashes(word_hashes(t), 5).tolist()) for t in texts]
    expected = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        alike = len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) if sets[a] and sets[b] else (texts[a] or "") == (texts[b] or "")
        if alike:
            expected = [expected[a] if c == expected[b] else c for c in expected]
    assert classes == dict(enumerate(expected))
    kept = near_copies.one_of_each_class(_docs(spark, texts).union(_docs(spark, texts[:1])))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))
    assert near_copies.near_copy_classes(_docs(spark, [])).count() == 0


def test_languages_of_held_out_texts(spark):
    """Words are invented for two made-up languages."""
    kinds = {"xx": "mora lanu tevi soral keda", "yy": "grint blosk trafd wunkt zerp"}
    rows = [(" ".join(random.Random(i).choices(kinds[k].split(), k=12)), k) for i in range(30) for k in kinds]
    model = language.fit_languages(_docs(spark, [t for t, _ in rows[:40]], [k for _, k in rows[:40]]))
    found = language.identify_languages(_docs(spark, [t for t, _ in rows[40:]] + [None, "123 !"]), model).orderBy("doc_id").collect()
    assert [r["language"] for r in found] == [k for _, k in rows[40:]] + ["und", "und"]
    assert found[-1]["language_score"] == 0 and found[0]["score"] == "x"


def test_quality_separates_junk(spark):
    """Junk rows are deliberately corrupted prose."""
    texts = [_prose(i, 40) if i % 2 else _prose(i, 40).replace(" ", "%%% ") for i in range(120)] + [None]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    docs = _docs(spark, texts)
    scores = [r["quality_score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).orderBy("doc_id").collect()]
    assert all((s >= quality.THRESHOLD) == bool(i % 2) for i, s in enumerate(scores[:120])) and scores[120] == 0
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None


def test_conversations_read_back(spark):
    """Turns are made up; some hold the format's own control strings."""
    turns = [(1, 1, "assistant", r"a<|im_end|>\<\|"), (1, 0, "user", None), (1, 2, "assistant", "b<|im_sep|>"), (2, 0, "x\n%0A", ""), (None, 0, None, "z"), (2, 0, "x\n%0A", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(frame).collect()}
    text = "user\n\nassistant\n" + turns[0][3] + "\nassistant\nb<|im_sep|>\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest() and got[1]["n_turns"] == 3
    assert got[1]["loss_sha256"] == hashlib.sha256((turns[0][3] + "b<|im_sep|>").encode()).hexdigest()
    assert got[2]["n_turns"] == 2 and got[None]["loss_chars"] == 0


def test_license_notices_are_named(spark):
    texts = ["Some prose here.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\n" + _prose(1, 30), _prose(2, 50), "He got a license to drive the car.", None, ""]
    docs = _docs(spark, texts + [_prose(i, 30) for i in range(10, 30)])
    found = licenses.find_notices(docs, licenses.fit_notices(docs)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(0, 1, "MIT"), (1, 0, "CC-BY-NC")]


def test_license_notices_in_longer_lines(spark):
    """The people and the Foo licence are made up."""
    mit = licenses.NOTICES["MIT"][4]
    texts = {
        "Copyright 2024 Jane Doe. Licensed under the Apache License, Version 2.0. See the file LICENSE in the source folder for details.": {"Apache"},
        mit: {"MIT"},
        _prose(3, 300) + " " + mit + " " + _prose(4, 300): {"MIT"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy": {"MIT"},
        "You should have received a copy of the GNU Affero General Public License along with this program.": {"AGPL"},
        "Released under the MIT License. " + _prose(5, 40) + " Licensed under CC BY-NC 4.0.": {"MIT", "CC-BY-NC"},
        "This project is licensed under the Foo License.": {"unknown"},
        "This work is licensed under CC BY-SA 4.0.": {"unknown"},
        "The driver was asked for a license and permission to park.": set(),
    }
    docs = _docs(spark, list(texts))
    found = licenses.find_notices(docs, licenses.fit_notices(_docs(spark, [_prose(i, 30) for i in range(10, 30)]))).collect()
    assert [{r["family"] for r in found if r["doc_id"] == i} for i in range(len(texts))] == list(texts.values())


def test_held_out_notices_are_named(spark):
    """None of these wordings is among the notices trained on; the names are made up."""
    texts = {
        "Copyright (c) 2019 The Quill Authors. All rights reserved. This code is licensed under the MIT license found in the root folder.": {"MIT"},
        "Quill is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License, version 3, as published by the Free Software Foundation.": {"AGPL"},
        "Quill is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.": {"LGPL"},
        "Quill is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3, as published by the Free Software Foundation.": {"GPL"},
        "All files here are licensed under the Apache License, Version 2.0, unless stated otherwise.": {"Apache"},
        "Quill comes with a copy of the GNU Affero General Public License, which you should have received along with the program.": {"AGPL"},
        "The source is subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL"},
        "Dual-licensed: released under the MIT License, or licensed under the Apache License, Version 2.0.": {"MIT", "Apache"},
        "The author has waived all copyright and related or neighboring rights to this work.": {"CC0"},
        "This is free and unencumbered software released into the public domain.": {"unknown"},
        "The court waived the fee, and the park is in the public domain of the town.": set(),
        "She had permission to use the boat, with or without a warrant.": set(),
    }
    docs = _docs(spark, list(texts))
    found = licenses.find_notices(docs, licenses.fit_notices(_docs(spark, [_prose(i, 30) for i in range(10, 60)]))).collect()
    assert {t: {r["family"] for r in found if r["doc_id"] == i} for i, t in enumerate(texts)} == texts
    assert len(found) == sum(map(len, texts.values()))


def test_notices_of_repeated_and_missing_rows(spark):
    text = "Released under the MIT License."
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None), (3, "")], "doc_id long, text string")
    model = licenses.fit_notices(rows)
    assert sorted(str(r["doc_id"]) for r in licenses.find_notices(rows, model).collect()) == ["1", "1", "None"]
    assert licenses.find_notices(rows.where("false"), licenses.fit_notices(rows.where("false"))).collect() == []


def test_spot_signatures_follow_edits():
    text = " ".join(f"the {w}" for w in _prose(5, 300).split())
    own, half = spot_signatures.spot_signatures(text), spot_signatures.spot_signatures(text[: len(text) // 2])
    assert spot_signatures.likeness(own, own) == 1 and 0.3 < spot_signatures.likeness(own, half) < 0.7
    assert spot_signatures.likeness(own, half, least=0.8) == 0
    assert len({spot_signatures.fingerprint(t) for t in (None, "", "!", "?", "one word")}) == 4


def test_neighbours_reach_recall(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(900, 16)).tolist()
    rows[5:40] = [rows[5]] * 35
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    frame = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, vector array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10).toPandas()
    matrix, hits = np.array(rows), 0
    for query, own in found.groupby("query_id"):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -scores))[:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert own["score"].to_numpy() == pytest.approx(scores[own["vec_id"]])
    assert found["query_id"].nunique() == 45 and hits >= 0.9 * 450


def test_long_rows_are_kept_whatever_their_id(spark):
    texts = [_prose(i, 40) for i in range(4)]
    docs = spark.createDataFrame(list(zip([None, None, 7, 7], texts)), "doc_id long, text string")
    rows = pieces.decode_documents(pieces.encode_documents(docs, size=64)).toPandas()
    assert rows["doc_id"].isna().any() and (rows["chunk"] == 0).sum() == 4
    assert sorted("".join(rows["text"])) == sorted("".join(texts))


def test_outliers_have_all_neighbours(spark):
    """Three vectors lie far from tight clusters, in a leaf of their own."""
    draw = np.random.default_rng(2)
    rows = np.concatenate([draw.normal(size=(400, 8)) * 0.01 + 50 * np.eye(8)[i] for i in range(4)] + [draw.normal(size=(3, 8)) * 0.01 + 400 * np.eye(8)[6]])
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, vector array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0 or vec_id >= 1600")).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 83


def test_languages_are_learned_from_long_texts_and_words(spark):
    """Words are invented; the second language has only long documents, the third only long words."""
    kinds = {"xx": ("mora lanu tevi soral keda", 12), "yy": ("grint blosk trafd wunkt zerp", 5_000), "zz": ("a" * 24 + "vuhoqi" * 4, 12)}
    rows = [(" ".join(random.Random(i).choices(kinds[k][0].split(), k=kinds[k][1])), k) for i in range(8) for k in kinds]
    model = language.fit_languages(_docs(spark, [t for t, _ in rows], [k for _, k in rows]))
    assert model.languages == ["xx", "yy", "zz"]
    assert model.predict(pd.Series(["blosk zerp grint", "vuhoqi vuhoqi"]))["language"].tolist() == ["yy", "zz"]


def test_languages_score_a_bounded_amount_of_text_at_once(monkeypatch):
    """The model is made up: every piece is as likely in both languages."""
    path = tokenizer_path("piece_bpe_32k.model")
    chances = np.full((language._pieces(path).count + 2, 2), 1e-3)
    texts = [_prose(i, 20) for i in range(30)] + ["", _prose(99, 400)]
    whole = language.LanguageModel(["xx", "yy"], chances, path).text_scores(texts)
    model, sizes = language.LanguageModel(["xx", "yy"], chances, path), []
    scored = model._block_scores
    monkeypatch.setattr(language, "_BLOCK_CHARS", 1_000)
    monkeypatch.setattr(model, "_block_scores", lambda block: sizes.append([len(t) for t in block]) or scored(block))
    assert (model.text_scores(texts) == whole).all()
    assert sum(map(len, sizes)) == len(texts) and all(sum(s) < 1_000 or len(s) == 1 for s in sizes)


def test_sketches_carry_no_bitmaps(spark):
    """A bitmap is stored once for each text, however many sketches the text shares."""
    rows = [(i, i, 1, 30, [1, 2, 3], [0] * near_copies.PARITY_WORDS) for i in range(4)]
    texts = spark.createDataFrame(rows, "content long, node long, copies long, size long, keys array<long>, parity array<long>")
    ranked = near_copies._shared_sketches(texts)
    assert ranked.count() == 12 and "parity" not in ranked.columns
    assert near_copies._candidates(ranked, texts).count() == 3


def test_likeness_counts_every_signature():
    """The texts differ only in signatures that the short form leaves out."""
    one = np.arange(1, 1001, dtype=np.uint64)
    other = np.concatenate([one[:500], one[500:] + np.uint64(5000)])
    assert spot_signatures.likeness(one, other) == pytest.approx(500 / 1500)


def test_texts_still_apart_meet_in_their_sketches(spark):
    """Sketches are made up: texts 1 to 4 are linked, 5 to 7 aren't, and 7 agrees with none."""
    rows = [(1, i, 10, 100, [0 if i < 7 else -1] * near_copies.PARITY_WORDS, 0) for i in range(1, 8)]
    ranked = spark.createDataFrame(rows, "key long, node long, copies long, size long, parity array<long>, central long")
    components = spark.createDataFrame([(i, 1) for i in range(1, 5)], "node long, component long")
    compared = spark.createDataFrame([(i, 1) for i in range(2, 8)], "a long, b long")
    for block in (2, 100):
        found = near_copies._still_apart(ranked.drop("parity"), ranked.select("node", "parity"), components, compared, block).collect()
        assert sorted((r["a"], r["b"]) for r in found) == [(5, 2), (5, 3), (5, 4), (6, 2), (6, 3), (6, 4), (6, 5)]


def test_parity_bitmaps_never_differ_more_than_the_texts():
    draw = np.random.default_rng(3)
    for size in (1, 30, 700, 5000):
        shingles = draw.integers(0, 2**63, 2 * size).astype(np.uint64)
        for shared in (0, size // 2, size):
            one, two = shingles[:size], shingles[size - shared : 2 * size - shared]
            bits = near_copies.parity_bitmap(one) ^ near_copies.parity_bitmap(two)
            assert sum(int(x).bit_count() for x in bits.view(np.uint64)) <= 2 * (size - shared)


def test_special_strings_count_only_as_written():
    path = tokenizer_path("word_bpe_49k.json")
    tokens = word_tokens(path)
    for text in ("a <|endoftext|> b", "a <|ENDOFTEXT|> b", "A<|EndOfText|>B Word", "<|x|> Ab<|startoftext|>"):
        assert np.frombuffer(tokens.ids(text), "<u4").tolist() == tokens.library.encode(text, add_special_tokens=False).ids


def test_numerals_are_no_letters_and_no_labels_reject_nothing(spark):
    texts = ["½ ²", "①", None, "", "words of a text"]
    model = language.fit_languages(_docs(spark, ["some words here", "einige Worte hier"], ["en", "de"]))
    found = language.identify_languages(_docs(spark, texts), model).orderBy("doc_id").collect()
    assert [(r["language"], r["language_score"]) for r in found[:4]] == [("und", 0.0)] * 4 and found[4]["language"] != "und"
    docs = _docs(spark, texts)
    assert corpus_pipeline.keep_known_language(spark, docs, "").count() == len(texts)


def test_unlearned_languages_are_not_kept(spark):
    """Words are invented; the last texts are in a third language and of random letters."""
    kinds = {"xx": "mora lanu tevi soral keda", "yy": "grint blosk trafd wunkt zerp"}
    rows = [(" ".join(random.Random(i).choices(kinds[k].split(), k=12)), k) for i in range(30) for k in kinds]
    noise = " ".join("".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=7)) for i in range(400))
    texts = [t for t, _ in rows] + ["mora", "quixu hyvaj ooppi " * 200, noise]
    docs = _docs(spark, texts, [k for _, k in rows] + [None] * 3)
    kept = corpus_pipeline.keep_known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(61))


def test_similar_signature_sets_equal_brute_force(spark):
    base = [" ".join(f"the {w}" for w in _prose(i, 20 + 15 * i).split()) for i in range(8)]
    texts = [*base, *[t + " the new end of it" for t in base], *[t[len(t) // 8 :] for t in base], base[3], base[3], None, ""]
    sets = [spot_signatures.spot_signatures(t) for t in texts]
    for least in (0.5, 0.8):
        found = {(r["doc_id"], r["other_id"]): r["likeness"] for r in spot_signatures.similar_pairs(_docs(spark, texts), least).collect()}
        every = {(a, b): spot_signatures.likeness(sets[a], sets[b]) for a, b in itertools.combinations(range(len(texts)), 2)}
        assert found == {pair: value for pair, value in every.items() if value >= least} and len(found) > 8
