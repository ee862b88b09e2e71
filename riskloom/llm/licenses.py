"""Find licence notices in documents and name their family.

A multinomial logistic regression over words and word pairs, trained on usual
notices of each family and on ordinary paragraphs with most weights driven to
zero, reads every paragraph in overlapping stretches and names the families it
takes them for. A name counts if the text near the stretch holds most of the word
pairs of one of the family's notices, or is a part of it, and has the pairs that
only this family uses. Stretches that grant or state a licence without such a
notice are of the family ``unknown``, if the regression finds them less ordinary
than it finds ordinary paragraphs that it wasn't trained on. Everything runs as
Spark expressions.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import load_table, store_table

ORDINARY = "none"
#: Ordinary paragraphs in training: about this many.
ORDINARY_SAMPLE = 3_000
UNKNOWN = "unknown"
#: Share of a notice's word pairs, or of a shorter paragraph's, that must agree.
LEAST_RESEMBLANCE = 0.6
#: Every notice and licence statement has one of these in lower case.
STEMS = ("licen", "permission", "permitted", "redistribut", "warrant", "gpl", "public domain", "cc0", "waive")
#: Paragraphs are read in stretches of this many words, each half over the one before.
STRETCH = 40
#: A family is named if it is at least this likely beside the likeliest one, since a stretch may hold two notices.
LEAST_SHARE = 0.01

#: Usual notices of each licence family, as authors write them into their files.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL, version 3 or later.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this program.",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL, version 3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC0": [
        "Released under CC0 1.0 Universal.",
        "This work is dedicated to the public domain under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
}

#: Wordings that many licences share: they speak for no family and train the class ``unknown``.
SHARED_WORDINGS = [
    "This project is licensed under the terms of the license in the file LICENSE.",
    "This work is released under the following license, version 1.0 or later.",
    "This program is distributed under the public license. This software is provided as is. See the license for details.",
    "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "SPDX-License-Identifier: 2.0 3.0 4.0 or later",
    "This software is free and released into the public domain.",
]
#: How a text grants or states a licence, whichever it is.
STATEMENT = (
    r"(?i)\b(?:licen[sc]ed|sublicensed)\s+(?:to\s+\S+\s+)?(?:under|by|solely|for)\b.{0,80}"
    r"|\b(?:released|distributed|redistributed|published|available|provided|covered|governed|use)\b.{0,40}\b(?:under|by|to)\b.{0,80}\blicen[sc]e\b"
    r"|\bspdx-license-identifier\b.{0,40}"
    r"|\bpermission\s+(?:is|to)\b.{0,80}\bgranted\b"
    r"|\b(?:terms|conditions)\s+of\b.{0,60}\blicen[sc]e\b"
    r"|\blicen[sc]e\s+(?:agreement|grants|permits|terms)\b.{0,40}"
    r"|\b(?:released|dedicated|placed|put)\s+(?:in|into|to)\s+the\s+public\s+domain\b"
)

_GAPS = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _GAPS), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def _constant(terms: list[str]) -> Column:
    """An array of terms as one literal, which plans much faster than one for each."""
    return F.split(F.lit("\n".join(terms)), "\n")


def _notice_pairs(notice: str) -> list[str]:
    words = [w for w in re.split(r"[^a-z0-9]+", notice.lower()) if w]
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))


def notice_terms() -> list[str]:
    """All words and word pairs of the notices above."""
    pairs = {pair for notices in NOTICES.values() for notice in notices for pair in _notice_pairs(notice)}
    return sorted(pairs | {word for pair in pairs for word in pair.split()})


def notice_templates() -> Iterator[tuple[str, list[str], list[str]]]:
    """Family, word pairs and the pairs that only this family uses, of each notice that has such pairs."""
    used = {family: {pair for notice in notices for pair in _notice_pairs(notice)} for family, notices in NOTICES.items()}
    shared = {pair for wording in SHARED_WORDINGS for pair in _notice_pairs(wording)}
    for family, notices in NOTICES.items():
        others = shared.union(*[pairs for name, pairs in used.items() if name != family])
        for notice in notices:
            pairs = _notice_pairs(notice)
            if own := [pair for pair in pairs if pair not in others]:
                yield family, pairs, own


@dataclass(frozen=True)
class NoticeModel:
    """Weights of ``terms`` per family (``families[0]`` is ordinary text) and the least probability of a notice."""

    families: list[str]
    terms: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    least: float


def fit_notices(docs: DataFrame) -> NoticeModel:
    """Train on the notices above, parts of them, and a sample of paragraphs of ``docs``.

    Paragraphs that speak of licences are kept out of the ordinary sample. A
    quarter of it isn't trained on but sets the least probability of a notice.
    """
    spark = docs.sparkSession
    families = [ORDINARY, *NOTICES, UNKNOWN]
    known = []
    for label, notices in enumerate([*NOTICES.values(), SHARED_WORDINGS], 1):
        for notice in notices:
            words = notice.split()
            known += [(notice, label, 20.0), (" ".join(words[len(words) // 3 :]), label, 5.0)]
            if len(words) > STRETCH // 2:
                known.append((" ".join(words[: len(words) // 2]), label, 5.0))
    n = docs.count()
    share = min(1.0, ORDINARY_SAMPLE / 4 / max(n, 1))
    drawn = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)) & (F.length("text") < 20_000))
    lines = drawn.select(F.explode(F.split("text", "\n")).alias("text")).where(~F.lower("text").rlike("licen[sc]e|copyright|warrant"))
    lines = lines.orderBy(F.xxhash64("text"), "text").limit(ORDINARY_SAMPLE).select("text", F.lit(0).alias("label"), F.lit(1.0).alias("weight"))
    generic = [("you may use this file", 0, 5.0), ("this work is under the version of the program", 0, 5.0), ("", 0, 5.0)]
    written = [F.struct(*[F.lit(v).alias(c) for v, c in zip(row, ("text", "label", "weight"))]) for row in known + generic]
    rows = spark.range(1).select(F.inline(F.array(*written))).unionByName(lines)
    terms = notice_terms()
    words = rows.withColumn("words", _words(F.col("text")))
    # stored with their terms, which would else be found anew for every feature
    grams = store_table(words.withColumn("grams", F.array_intersect(F.concat("words", _pairs(F.col("words"))), _constant(terms))), "notices")
    dense = F.transform(_constant(terms), lambda term: F.array_contains("grams", term).cast("double"))
    # a few thousand short rows: one task spares every training step the cost of many
    held_out = (F.col("label") == 0) & (F.pmod(F.xxhash64("text"), F.lit(4)) == 0) & (F.col("weight") == 1)
    rows = grams.select(F.col("label").cast("double"), "weight", held_out.alias("held_out"), array_to_vector(dense).alias("features")).coalesce(1).cache()
    try:
        fitted = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.8, maxIter=60, weightCol="weight", standardization=False).fit(rows.where("NOT held_out"))
        chance = vector_to_array("probability")
        ordinary = fitted.transform(rows.where("held_out")).select((1 - F.get(chance, F.lit(0))).alias("p"))
        worst = ordinary.agg(F.max("p")).first()[0] or 0.0
    finally:
        rows.unpersist()
    weights = fitted.coefficientMatrix.toArray().tolist()
    return NoticeModel(families[: len(weights)], terms, weights, fitted.interceptVector.toArray().tolist(), max(0.5, min(worst, 0.9)))


def _has_stem(text: Column) -> Column:
    lowered = F.lower(text)
    return functools.reduce(Column.__or__, [lowered.contains(stem) for stem in STEMS])


def _resemblance(pairs: list[str], own: list[str]) -> Column:
    """How much of a notice the stretch of column ``pairs`` most like it has; null if too little.

    Stretches are half as long again as the notice and start every half
    notice, so one of them holds the notice wherever it stands.
    """
    length, step = len(pairs) + len(pairs) // 2 + 1, max(1, len(pairs) // 2)
    n, alone = F.size("pairs"), F.size("distinctive")

    def share(part: Column, of: list[str], most: Column) -> Column:
        return F.size(F.array_intersect(part, _constant(of))) / F.greatest(F.least(F.lit(len(of)), most), F.lit(1))

    def measure(start: Column) -> Column:
        part = F.slice("pairs", start + 1, F.lit(length))
        return F.least(share(part, pairs, n), share(part, own, alone))

    # what the whole text lacks no stretch of it has
    possible = F.least(share(F.col("known"), pairs, n), share(F.col("known"), own, alone)) >= LEAST_RESEMBLANCE
    return F.when(possible, F.array_max(F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(step)), measure)))


def _with_odds(stretches: DataFrame, model: NoticeModel) -> DataFrame:
    """Add ``odds``: how much likelier than ordinary text each family is for column ``words``."""
    terms = _constant(model.terms)
    known = F.array_intersect(F.concat("words", _pairs(F.col("words"))), terms)
    scored = stretches.withColumn("at", F.transform(known, lambda term: (F.array_position(terms, term) - 1).cast("int")))

    def total(row: list[float], start: float) -> Column:
        weight = _constant([repr(w) for w in row]).cast("array<double>")
        return F.aggregate("at", F.lit(float(start)), lambda done, i: done + F.get(weight, i))

    totals = [total(row, start) for row, start in zip(model.weights, model.intercepts)]
    scored = scored.withColumn("totals", F.array(*totals)).drop("at")
    return scored.withColumn("odds", F.transform(F.slice("totals", 2, len(totals)), lambda t: F.exp(t - F.get("totals", F.lit(0))))).drop("totals")


def find_notices(docs: DataFrame, model: NoticeModel) -> DataFrame:
    """Licence notices in documents (doc_id, text): doc_id, paragraph (line
    number from 0), family, probability (of the family against ordinary text),
    resemblance and the paragraph.

    A paragraph with notices of several families has a row for each. One that
    states a licence without any known notice is ``unknown``, resemblance 0.
    Null and empty texts have none. Repeated rows give their notices again.
    """
    templates = list(notice_templates())
    every = sorted({pair for _, pairs, _ in templates for pair in pairs})
    common = sorted(set(every) - {pair for _, _, own in templates for pair in own} | {p for w in SHARED_WORDINGS for p in _notice_pairs(w)})
    lines = docs.where(_has_stem(F.col("text"))).select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    # stored with a key of their own, since doc_id may be null or repeated
    lines = store_table(lines.where(_has_stem(F.col("text"))).withColumn("row", F.monotonically_increasing_id()), "licence_lines")

    step, all_words = STRETCH // 2, F.col("all_words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(all_words) - step - 1, F.lit(0)), F.lit(step))
    stretches = lines.select("row", _words(F.col("text")).alias("all_words")).withColumn("start", F.explode(starts))
    around = F.slice(all_words, F.greatest(F.col("start") - STRETCH, F.lit(0)) + 1, F.lit(3 * STRETCH))
    stretches = stretches.select("row", F.slice(all_words, F.col("start") + 1, F.lit(STRETCH)).alias("words"), around.alias("around"))
    scored = _with_odds(stretches.where(_has_stem(F.array_join("words", " "))), model)
    likeliest = F.array_max("odds")
    named = scored.where(likeliest / (likeliest + 1) >= model.least).withColumn("pairs", _pairs(F.col("around")))
    named = named.withColumns({"known": F.array_intersect("pairs", _constant(every)), "distinctive": F.array_except("pairs", _constant(common))})

    found = []
    for i, family in enumerate(NOTICES):
        odds = F.get("odds", F.lit(i))
        likely = (odds >= LEAST_SHARE * likeliest) & (odds / (odds + 1) >= model.least)
        alike = F.greatest(F.lit(0.0), *[_resemblance(pairs, own) for name, pairs, own in templates if name == family])
        found.append(F.when(likely, F.struct(F.lit(family).alias("family"), (odds / (odds + 1)).alias("probability"), alike.alias("resemblance"))))
    confirmed = F.filter(F.array(*found), lambda f: f["resemblance"] >= LEAST_RESEMBLANCE)
    unknown = F.struct(F.lit(UNKNOWN).alias("family"), (likeliest / (likeliest + 1)).alias("probability"), F.lit(0.0).alias("resemblance"))
    notices = named.select("row", confirmed.alias("confirmed"), unknown.alias("unknown"))
    notices = notices.select("row", F.inline(F.when(F.size("confirmed") > 0, F.col("confirmed")).otherwise(F.array("unknown"))))
    notices = notices.groupBy("row", "family").agg(F.max("probability").alias("probability"), F.max("resemblance").alias("resemblance"))
    own = F.collect_list(F.struct("family", "probability", "resemblance")).alias("own")
    of_line = lines.join(notices.groupBy("row").agg(own), "row")
    known = F.filter("own", lambda f: f["family"] != UNKNOWN)
    stated = F.when(F.col("text").rlike(STATEMENT), F.col("own"))
    of_line = of_line.select("doc_id", "paragraph", "text", F.inline(F.when(F.size(known) > 0, known).otherwise(stated)))
    return of_line.select("doc_id", "paragraph", "family", "probability", "resemblance", "text")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = load_table(spark, tables_dir, "documents")
    return find_notices(docs, fit_notices(docs))
