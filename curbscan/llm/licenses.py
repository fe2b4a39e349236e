"""Licence notices in the paragraphs of whole texts.

A logistic regression over word n-grams, trained on known notices and on
paragraphs that are none, names the licence family of a paragraph. Its L1
penalty keeps few n-grams. The probability from which a family is believed is
calibrated on rows kept from training; below it a notice counts as unknown. The
family's known notices must then share enough n-grams with the paragraph.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscan.llm.texts import quoted
from curbscan.sources.tables import read_table

UNKNOWN = "unknown"
#: A line with one of these is reported even if its family isn't known.
NOTICE_WORDS = ("licens", "licenc", "lizenz", "copyright", "permission", "redistribut", "rights reserved", "public domain",
                "(c) 19", "(c) 20", "\N{COPYRIGHT SIGN}", "gpl", "cc by", "cc-by", "apache-2.0", "creative commons")
#: A word of an n-gram.
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Words found in most texts, looked for only if a notice has too few others.
COMMON_WORDS = frozenset("a all and are be by can der for from in is it may of or that the this to under unter use with you".split())
#: What surrounds the words of a commented line.
COMMENT_MARKS = r"^(?:\s|[#*/;%!>|]|--|<!--|(?i:rem|dnl)\s)+|(?:\s|\*/|[#*|]|-->)+$"
#: Most lines that a notice is wrapped over.
MOST_LINES = 12

#: Common notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0",
               "This project is distributed under the terms of the Apache License 2.0.",
               "Lizenziert unter der Apache-Lizenz, Version 2.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "Creative Commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "SPDX-License-Identifier: CC-BY-4.0", "CC BY-SA 4.0", "CC BY 4.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation.",
            "Released under the GPL license, version 2 or later.", "SPDX-License-Identifier: GPL-3.0-or-later",
            "Released under GPLv3.", "Licensed under GPLv2.", "Lizenziert unter der GPL."],
    "MIT": ["Released under the MIT License.", "This software is licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files.", "SPDX-License-Identifier: MIT",
            "Lizenziert unter der MIT-Lizenz."],
    "Mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Released under the Mozilla Public License 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "All rights reserved": ["All rights reserved.", "Copyright by the author. All rights reserved.",
                            "No part of this publication may be reproduced without prior written permission."],
}
#: Sentences with the same words that are no notices.
OTHER_SENTENCES = [
    "You need a driving license to rent a car.", "Her fishing license expired in May.", "The bar lost its license.",
    "Ask for permission before you enter the site.", "The museum gave us permission to film.",
    "The general public may visit the foundation.", "Copyright law was discussed at the meeting.",
    "The committee wants to redistribute the funds.", "The license fee of the station rose again.",
    "Version 2 of the plan is free of charge for the public.", "The Apache helicopter landed at the base.",
    "Students at MIT released a new version of the robot.", "The source of the river lies in a public park.",
    "The common people of the city were creative.", "He holds a pilot license and a boat license.",
    "The new software is used by the public library.",
]


def ngrams(paragraph: Column) -> Column:
    """Distinct lower-case words and word pairs of a paragraph."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit(WORD), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.contains(" "))))


def names_licence(paragraph: Column) -> Column:
    """Whether a paragraph has one of ``NOTICE_WORDS``."""
    lower, found = F.lower(paragraph), F.lit(False)
    for word in NOTICE_WORDS:
        found = found | lower.contains(word)
    return found


def _rows(spark: SparkSession, pairs: list[tuple[str, str]], text: str) -> DataFrame:
    """(family, ``text``) of a short list."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias(text)) for f, t in pairs]))
    return spark.range(1).select(each.alias("r")).select("r.*")


def known_notices(spark: SparkSession) -> DataFrame:
    """(family, notice) of ``NOTICES``."""
    return _rows(spark, [(f, n) for f, notices in NOTICES.items() for n in notices], "notice")


class LicenceClassifier:
    """Sparse multinomial logistic regression over the n-grams of known notices."""

    def __init__(self, spark: SparkSession):
        self.families = [UNKNOWN, *NOTICES]
        label = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")) - 1
        notices = known_notices(spark)
        # Parts of a notice teach what it is known by when words around it differ.
        words = F.split("notice", " ")
        cut = F.explode(F.array(*[F.struct(F.lit(a).alias("from"), F.lit(b).alias("to"))
                                  for a, b in ((0.0, 1.0), (0.0, 0.8), (0.2, 1.0), (0.1, 0.9))]))
        size = F.size("words")
        parts = notices.withColumn("words", words).withColumn("cut", cut).select("family", F.concat_ws(" ", F.slice(
            "words", F.floor(size * F.col("cut.from")).cast("int") + 1,
            F.ceil(size * (F.col("cut.to") - F.col("cut.from"))).cast("int"))).alias("p"))
        others = _rows(spark, [(UNKNOWN, s) for s in OTHER_SENTENCES], "p")
        others = others.unionByName(others.withColumn("p", F.regexp_replace("p", r"^\S+ \S+ ", "")))
        rows = parts.unionByName(others).select(label.cast("double").alias("label"), ngrams(F.col("p")).alias("ngrams"))
        self.vectors = CountVectorizer(inputCol="ngrams", outputCol="features", binary=True, minDF=2).fit(rows)
        rows = self.vectors.transform(rows).withColumn("kept_back", F.pmod(F.xxhash64("ngrams"), F.lit(5)) == 0)
        self.model = LogisticRegression(family="multinomial", regParam=0.003, elasticNetParam=1.0, maxIter=100).fit(
            rows.filter("not kept_back"))
        # A family must be likelier than it ever is for kept-back rows that are no notice.
        highest = self.predict(rows.filter("kept_back and label = 0")).agg(F.max("family_probability")).first()[0]
        self.threshold = min(max(0.5, highest or 0.0), 0.9)

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (``ngrams``, maybe ``features``) with the likeliest family and its probability."""
        if "features" not in rows.columns:
            rows = self.vectors.transform(rows)
        p = F.slice(vector_to_array("probability"), 2, len(self.families) - 1)
        return (self.model.transform(rows).withColumn("_p", p).withColumn("family_probability", F.array_max("_p"))
                .withColumn("family", F.element_at(F.array(*map(F.lit, self.families[1:])),
                                                   F.array_position("_p", F.array_max("_p")).cast("int")))
                .drop("features", "rawPrediction", "probability", "prediction", "_p"))


def passages(text: Column) -> Column:
    """Runs of lines that may hold one notice: ``start`` and ``end`` (lines from 0, inclusive) and the joined ``text``.

    A run starts at any line, never crosses a blank one, and grows until the
    lines before its last are as long as the longest known notice. Comment marks
    around lines are left out.
    """
    longest = max(len(n) for notices in NOTICES.values() for n in notices)
    lines = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, COMMENT_MARKS, ""))

    def runs(lines: Column) -> Column:
        def from_line(line, start):
            def joined(n):
                return F.concat_ws(" ", F.slice(lines, start + 1, n))

            def size(n):
                return F.aggregate(F.slice(lines, start + 1, n), F.lit(0), lambda total, part: total + F.length(part))

            more = F.filter(F.sequence(F.lit(2), F.lit(MOST_LINES)), lambda n: (F.length(line) < longest) & (
                start + n <= F.size(lines)) & (size(n - 1) < longest) & ~F.array_contains(F.slice(lines, start + 1, n), ""))
            return F.transform(F.concat(F.array(F.lit(1)), more), lambda n: F.struct(
                start.alias("start"), (start + n - 1).alias("end"), joined(n).alias("text")))

        return F.flatten(F.transform(lines, from_line))

    # Bound once, as the lines are looked at many times.
    return F.flatten(F.transform(F.array(lines), runs))


def telling_words(min_similarity: float) -> list[str]:
    """Words of which every text has one that shares ``min_similarity`` of its n-grams with a known notice."""
    telling = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = re.findall(WORD, notice.lower())
        grams = {(w,) for w in words} | set(zip(words, words[1:]))
        left = grams
        for word in sorted(set(words), key=lambda w: (w in COMMON_WORDS, -len(w), w)):  # rare ones first
            if len(left) < min_similarity * len(grams) or not left:
                break
            telling.add(word)
            left = {g for g in left if word not in g}
    return sorted(telling)


def without_overlaps(found: Column) -> Column:
    """Of passages in order of preference, those that share no line with a preferred one."""
    def add(taken, p):
        shared = F.exists(taken, lambda t: (t["start"] <= p["end"]) & (p["start"] <= t["end"]))
        return F.when(shared, taken).otherwise(F.concat(taken, F.array(p)))

    return F.aggregate(found, F.filter(found, lambda p: F.lit(False)), add)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_similarity: float = 0.6) -> DataFrame:
    """One row per passage that names a licence: id, ``paragraph``, ``family``, and why.

    A passage is a line or several that a notice is wrapped over; ``paragraph`` is
    its first line, from 0. ``family_probability`` is the classifier's, ``similarity``
    the share of the nearest known notice of that family found in the passage. Where
    either is too low, lines with one of ``NOTICE_WORDS`` are "unknown". Null and
    empty texts have none, repeated rows give repeated rows, and further input
    columns are left out.
    """
    spark = docs.sparkSession
    classifier = LicenceClassifier(spark)
    telling = F.array(*map(F.lit, telling_words(min_similarity)))

    def may_name(text: Column) -> Column:
        return names_licence(text) | F.arrays_overlap(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), telling)

    named = (docs.select(quoted(id_col).alias("_id"), quoted(text_col).alias("_text")).filter(may_name(F.col("_text")))
             .withColumn("_row", F.monotonically_increasing_id()))
    parts = (named.select("_id", "_row", F.explode(passages(F.col("_text"))).alias("p")).select("_id", "_row", "p.*")
             .filter(may_name(F.col("text"))).withColumn("ngrams", ngrams(F.col("text"))))
    notices = known_notices(spark).groupBy("family").agg(F.collect_list(ngrams(F.col("notice"))).alias("notices"))
    # One row per family of the list above.
    compared = classifier.predict(parts).join(F.broadcast(notices), "family").withColumn(
        "similarity", F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("ngrams"))) / F.size(n))))
    sure = (F.col("family_probability") >= classifier.threshold) & (F.col("similarity") >= min_similarity)
    found = compared.withColumn("unsure", ~sure).filter(
        ~F.col("unsure") | ((F.col("start") == F.col("end")) & names_licence(F.col("text"))))
    # The fullest match comes first, then the shortest passage.
    best = F.struct("unsure", (-F.col("similarity")).alias("_order"), (F.col("end") - F.col("start")).alias("_more"),
                    "start", "end", "family", "family_probability", "similarity", "text")
    kept = found.groupBy("_row").agg(F.first("_id").alias("_id"), F.sort_array(F.collect_list(best)).alias("found")).select(
        "_id", F.explode(without_overlaps(F.col("found"))).alias("p")).select("_id", "p.*")
    return kept.select(F.col("_id").alias(id_col), F.col("start").alias("paragraph"), F.when(
        F.col("unsure"), UNKNOWN).otherwise(F.col("family")).alias("family"), "family_probability", "similarity", "text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents with their family."""
    return find_licences(read_table(spark, data_dir, "documents"))
