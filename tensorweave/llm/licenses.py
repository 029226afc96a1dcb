"""Licence notices in documents, by a trained paragraph classifier.

Each line of a text is one paragraph, and so is the passage around each line
break, because notices are often wrapped over several lines. Long lines that
use a word of licences are cut into overlapping pieces, in which other text
cannot outweigh a notice. A multinomial logistic regression over the words and
word pairs of notices is trained on known notices, on those of further licences
as one class "unknown", each alone and amid the first words of documents, and on
all ordinary paragraphs of the documents. Its threshold is set so that few of all
ordinary paragraphs pass. What passes is then compared with the
family's notices; a paragraph that resembles none of them, but speaks of a
licence, is reported as an unknown one too. Only paragraphs that can meet one of
these two conditions are classified: they hold at least one of a few words, chosen
so that no similar paragraph lacks all of them. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tensorweave.llm.quality import kth_largest
from tensorweave.llm.tables import keep
from tensorweave.session import read_table

# Common notices of each licence family, as authors write them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Distributed under the terms of the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Text is available under the Creative Commons Attribution License.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released into the public domain under CC0 1.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved. No part of this work may be reproduced without permission."],
}
# Licences without a family of their own, and ways to name one, as examples of unknown licences.
OTHER_LICENSES = ["ISC", "zlib", "Boost Software", "Eclipse Public", "EUPL", "Artistic", "SIL Open Font", "PostgreSQL", "Academic Free", "Zope Public"]
PHRASES = ["Licensed under the {} license.", "Distributed under the {} License, Version 2.", "This program is licensed under the terms of the {}."]
OTHER_NOTICES = [
    *(phrase.format(name) for phrase in PHRASES for name in OTHER_LICENSES),
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "This is free and unencumbered software released into the public domain.",
    "Use is subject to the terms of the license agreement.",
    "SPDX-License-Identifier: ISC",
]
UNKNOWN = "unknown"
FAMILIES = ["none", UNKNOWN, *sorted(NOTICES)]
# Every known notice holds one of these, in any case.
STEMS = ["licens", "licenc", "copyright", "rights reserved", "public domain", "redistribut", "hereby granted"]
TELLING = "(?i)" + "|".join(STEMS)
# All ordinary paragraphs together weigh at most as much in training as this many notices,
# and all notices amid other text as this many times the notices alone.
ORDINARY_WEIGHT, AMID_WEIGHT = 3_000, 20
# Words of a document put before and after a notice.
AROUND = 12
# Share of ordinary paragraphs that may pass the threshold, and the least threshold. It is low,
# as the classifier has seen far more ordinary paragraphs than notices.
FALSE_ALARMS = 0.001
LEAST_PROBABILITY = 0.02
SIMILARITY = 0.8
# Words taken on each side of a line break: a notice that crosses it is then whole.
REACH = max(len(text.split()) for texts in NOTICES.values() for text in texts)
# Words of the pieces of a long line. The next piece starts so much earlier that a notice is whole in one of them.
PIECE, PIECE_STEP = REACH + REACH // 2, REACH // 2
# Blanks and comment marks at the ends of lines.
MARGIN = " \t\r*/#;%<>!|-"


def _words(text: Column) -> Column:
    """Lower-case words of a paragraph."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.+-]+|[.-]+(?=\s|$)"), "")


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    """Add ``terms``, the words and pairs of neighbours, to each ``paragraph``."""
    words = NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs.withColumn("words", _words(F.col("paragraph"))))
    return words.withColumn("terms", F.concat("words", "pairs")).drop("words", "pairs")


def notices(spark: SparkSession) -> DataFrame:
    """(family, notice, terms) of all known notices."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    table = _with_terms(spark.createDataFrame(rows, "family string, paragraph string"))
    return table.select("family", F.col("paragraph").alias("notice"), F.array_distinct("terms").alias("terms"))


def _training_paragraphs(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """(family, amid, paragraph) of every ordinary paragraph, and of one of the ``examples`` amid the first words of each document.

    Ordinary are those that do not speak of licences. ``examples`` are numbered by ``place``.
    """
    first = F.substring_index("text", " ", AROUND)
    first = F.when(~_holds_any(first, STEMS), first)
    dealt = F.pmod(F.xxhash64("text"), F.lit(examples.count())).alias("place")
    amid = docs.where("text != ''").select(dealt, first.alias("around")).join(F.broadcast(examples), "place")
    amid = amid.select("family", F.lit(True).alias("amid"), F.concat_ws(" ", "around", "paragraph", "around").alias("paragraph"))
    lines = docs.select(F.lit("none").alias("family"), F.lit(False).alias("amid"), F.explode(F.split("text", "\n")).alias("paragraph"))
    return lines.where((F.length("paragraph") > 0) & ~_holds_any(F.col("paragraph"), STEMS)).union(amid)


def _share_without(words: list[str], absent: set[str]) -> float:
    """Most that a paragraph without the ``absent`` words can share of a notice's words and word pairs."""
    terms = {(word,) for word in words} | set(zip(words, words[1:]))
    return sum(absent.isdisjoint(term) for term in terms) / len(terms)


def telling_words(notice_words: list[list[str]]) -> set[str]:
    """Words of which every paragraph that is similar to one of the notices holds at least one.

    For each notice those that speak of licences come first, then those that few other notices use.
    """
    uses = Counter(word for words in notice_words for word in set(words))
    chosen = set()
    for words in notice_words:
        ranked = sorted(uses.keys() & words, key=lambda word: (not any(stem in word for stem in STEMS), uses[word], -len(word), word))
        needed = next(n for n in range(1, len(ranked) + 1) if _share_without(words, set(ranked[:n])) < SIMILARITY)
        chosen.update(ranked[:needed])
    return chosen


def notice_marks(spark: SparkSession) -> list[str]:
    """Strings, in lower case, of which every paragraph that can be reported holds at least one."""
    texts = spark.createDataFrame([(text,) for family in NOTICES.values() for text in family], "paragraph string")
    words = telling_words([row[0] for row in texts.select(_words(F.col("paragraph"))).collect()])
    return STEMS + sorted(word for word in words if not any(stem in word for stem in STEMS))


def _holds_any(text: Column, marks: list[str]) -> Column:
    """Whether a text holds one of the marks, in any case. The array of one keeps it from being lower-cased for each."""
    return F.exists(F.array(F.lower(text)), lambda lower: reduce(Column.__or__, [F.contains(lower, F.lit(mark)) for mark in marks]))


def fit_license_model(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and its threshold, with all ordinary paragraphs of ``docs``."""
    spark = docs.sparkSession
    texts = [(family, text) for family, known in NOTICES.items() for text in known] + [(UNKNOWN, text) for text in OTHER_NOTICES]
    examples = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "place long, family string, paragraph string")
    terms = _with_terms(examples).select(F.explode("terms").alias("term")).distinct()
    counter = CountVectorizerModel.from_vocabulary(sorted(row[0] for row in terms.collect()), "terms", "features").setBinary(True)

    def labelled(paragraphs: DataFrame) -> DataFrame:
        label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
        return counter.transform(_with_terms(paragraphs)).select(label.cast("double").alias("label"), "amid", "features")

    found = keep(labelled(_training_paragraphs(docs, examples)), "license-paragraphs")
    rows = {row["amid"]: row["count"] for row in found.groupBy("amid").count().collect()}
    ordinary, amid = rows.get(False, 0), rows.get(True, 0)
    weight = F.when(F.col("amid"), min(1.0, AMID_WEIGHT * len(texts) / max(1, amid))).otherwise(min(1.0, ORDINARY_WEIGHT / max(1, ordinary)))
    alone = labelled(examples.withColumn("amid", F.lit(True))).withColumn("weight", F.lit(1.0)).coalesce(1)
    train = found.withColumn("weight", weight).union(alone)
    model = LogisticRegression(maxIter=60, regParam=1e-4, family="multinomial", weightCol="weight").fit(train)
    model.setProbabilityCol("").setPredictionCol("")  # both follow from the raw scores
    passing = _scored(found.where("not amid"), model).where(F.col("probability") > LEAST_PROBABILITY).select("probability")
    alarms, allowed = keep(passing, "license-alarms"), int(FALSE_ALARMS * ordinary)
    threshold = kth_largest(alarms, "probability", allowed + 1) if alarms.count() > allowed else LEAST_PROBABILITY
    return PipelineModel([counter, model]), threshold


def classify(paragraphs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add terms, the likeliest family and the probability of any notice to each ``paragraph``."""
    return _scored(_with_terms(paragraphs), model)


def _scored(paragraphs: DataFrame, model: Transformer) -> DataFrame:
    """Add the likeliest family and the probability of any notice."""
    scored = model.transform(paragraphs).drop("features")
    # filters on the result do not move below a generator, so each paragraph is scored once
    scored = scored.select("*", F.explode(F.array(vector_to_array("rawPrediction"))).alias("scores")).drop("rawPrediction")
    families = F.slice("scores", 2, len(FAMILIES) - 1)  # the first score is that of no notice
    family = F.element_at(F.array(*map(F.lit, FAMILIES[1:])), F.array_position(families, F.array_max(families)).cast("int"))
    odds = F.aggregate(families, F.lit(0.0), lambda total, score: total + F.exp(score - F.col("scores")[0]))
    return scored.withColumn("family", family).withColumn("probability", 1 - 1 / (1 + odds)).drop("scores")


def _passages(docs: DataFrame, marks: list[str]) -> DataFrame:
    """Every line, and for every line but the last of a block the passage from its end into the next lines.

    Blocks end at blank lines. ``wrapped`` tells passages from lines; ``row`` tells rows of ``docs`` apart.
    Only those that hold one of the ``marks`` are kept.
    """
    lines = F.split("text", "\n")
    bare = F.transform(lines, lambda line: F.btrim(line, F.lit(MARGIN)))
    heads = F.transform(lines, lambda line: F.substring_index(F.btrim(line, F.lit(MARGIN)), " ", REACH))
    # the generator keeps the arrays from being computed anew for each line
    parts = F.inline(F.array(F.struct(lines.alias("lines"), bare.alias("bare"), heads.alias("heads"))))
    texts = docs.where(_holds_any(F.col("text"), marks)).select("doc_id", F.monotonically_increasing_id().alias("row"), parts)

    def passage(line: Column, i: Column) -> Column:
        block = F.substring_index(F.array_join(F.slice("heads", i + 2, F.lit(REACH)), "\n "), "\n \n", 1)
        text = F.concat_ws("\n", F.substring_index(line, " ", -REACH), F.substring_index(block, " ", REACH))
        return F.struct(i.alias("paragraph_no"), F.lit(True).alias("wrapped"), F.when((line != "") & (F.get("heads", i + 1) != ""), text).alias("paragraph"))

    def pieces(line: Column) -> Column:
        words = F.split(line, " ")
        cut = F.transform(F.sequence(F.lit(1), F.size(words), F.lit(PIECE_STEP)), lambda i: F.array_join(F.slice(words, i, PIECE), " "))
        return F.when(F.rlike(line, F.lit(TELLING)) & (F.size(words) > PIECE), cut).otherwise(F.array(line))

    def single(line: Column, i: Column) -> Column:
        return F.transform(pieces(line), lambda piece: F.struct(i.alias("paragraph_no"), F.lit(False).alias("wrapped"), piece.alias("paragraph")))

    units = texts.select("doc_id", "row", F.inline(F.concat(F.flatten(F.transform("lines", single)), F.transform("bare", passage))))
    return units.where(_holds_any(F.col("paragraph"), marks))


def _best_pieces(found: DataFrame) -> DataFrame:
    """Of the pieces of a line that name the same family, the likeliest one."""
    best = Window.partitionBy("row", "paragraph_no", "wrapped", "family").orderBy(F.desc("similarity"), F.desc("probability"), "paragraph")
    return found.withColumn("best", F.row_number().over(best)).where("best = 1").drop("best")


def _without_overlaps(found: DataFrame) -> DataFrame:
    """One row for each notice: passages that repeat a line or a later passage go, and so do fragments of a known notice."""
    no, known, wrapped = F.col("paragraph_no"), F.col("similarity") >= SIMILARITY, F.col("wrapped")
    end = no + F.size(F.split("paragraph", "\n")) - 1
    family, document = Window.partitionBy("row", "family"), Window.partitionBy("row")

    def following(kind: Column, among: WindowSpec) -> Column:
        """The next line of a kind, or passage of it that starts later."""
        back = among.orderBy(F.desc("paragraph_no"))
        here, after = back.rangeBetween(Window.unboundedPreceding, 0), back.rangeBetween(Window.unboundedPreceding, -1)
        return F.least(F.min(F.when(kind & ~wrapped, no)).over(here), F.min(F.when(kind & wrapped, no)).over(after))

    covered = F.max(F.when(known & wrapped, end)).over(family.orderBy("paragraph_no").rangeBetween(Window.unboundedPreceding, 0))
    fragment = ~known & F.coalesce(covered >= no, F.lit(False))
    # the first words of a known notice may look like those of another family
    same = F.when(known, following(known, family)).otherwise(F.least(following(F.lit(True), family), following(known, document)))
    repeated = wrapped & F.coalesce(same <= end, F.lit(False))
    return found.withColumn("surplus", fragment | repeated).where("not surplus")


def license_notices(docs: DataFrame) -> DataFrame:
    """Every paragraph that holds a licence notice: its family, probability and likeness to known notices.

    Returns doc_id, paragraph_no (from 0), family, probability, similarity (the
    share of a notice's words and word pairs found in the paragraph) and the
    text. A notice wrapped over several lines has the number of its first line,
    and its text is the passage from there. A long line is reported once for each
    family that it names, with the piece that holds the notice. ``family`` is
    ``unknown`` for other licences, and where no notice of the predicted family
    is similar enough. Null and empty texts have
    no notice; other columns are ignored, and repeated rows are reported as
    often as they occur.
    """
    model, threshold = fit_license_model(docs)
    # what holds no mark would be dropped below whatever its family, so it need not be classified
    found = classify(_passages(docs, notice_marks(docs.sparkSession)), model).where(F.col("probability") >= threshold)
    known = notices(docs.sparkSession).groupBy("family").agg(F.collect_list("terms").alias("known"))  # a fixed, small table
    shares = F.transform("known", lambda k: F.size(F.array_intersect(k, F.col("terms"))) / F.size(k))
    found = found.join(F.broadcast(known), "family", "left").withColumn("similarity", F.coalesce(F.array_max(shares), F.lit(0.0))).drop("known", "terms")
    found = found.where((F.col("similarity") >= SIMILARITY) | F.rlike("paragraph", F.lit(TELLING)))
    family = F.when(F.col("similarity") >= SIMILARITY, F.col("family")).otherwise(UNKNOWN)
    return _without_overlaps(_best_pieces(found)).select("doc_id", "paragraph_no", family.alias("family"), "probability", "similarity", "paragraph")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, data_dir, "documents"))
