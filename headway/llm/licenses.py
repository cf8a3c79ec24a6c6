"""Finds licence notices in documents with a trained paragraph classifier.

A logistic regression over hashed word pairs and words names the licence family of
each paragraph, or none. Comparing the paragraph with the family's template texts
then confirms the prediction. The model is trained from the templates and a
bounded sample of ordinary paragraphs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.text import NON_ALPHANUMERIC, ascii_folded, gram_hashes, let, text_key, words
from headway.session import materialize

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:")
_BSD_2 = (f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions"
          " and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
          " this list of conditions and the following disclaimer in the documentation and/or other materials provided"
          " with the distribution.")


def _gnu(name: str, version: str, program: str = "program", may: str = "is free software: you") -> str:
    return (f"This {program} {may} can redistribute it and/or modify it under the terms of the GNU {name} Public License"
            f" as published by the Free Software Foundation, either version {version} of the License, or (at your option)"
            " any later version.")


#: Usual notices of each licence family. ``bsd`` is what both BSD licences begin with.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at",
    ],
    "agpl-3.0": ["Licensed under the GNU Affero General Public License, version 3.", _gnu("Affero General", "3")],
    "bsd": [_BSD],
    "bsd-2-clause": ["Released under the BSD 2-Clause License.", _BSD_2],
    "bsd-3-clause": [
        "Released under the BSD 3-Clause License.",
        f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
        " or promote products derived from this software without specific prior written permission.",
    ],
    "bsl-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "cc0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights"
                " to this work."],
    "cc-by-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "epl-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public"
                " License 2.0"],
    "gpl-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu("General", "2", may="is free software; you"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License version 2 as published by the Free Software Foundation.",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu("General", "3"),
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "lgpl-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.",
                 _gnu("Lesser General", "2.1", "library")],
    "lgpl-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", _gnu("Lesser General", "3")],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and"
             " to alter it and redistribute it freely, subject to the following restrictions:"],
}
FAMILIES = ["none", *TEMPLATES]
#: Ordinary paragraphs in the training sample; half as many again calibrate the threshold.
BACKGROUND = 4000
FEATURES = 1 << 13
#: Share of a template's word triples that a paragraph must hold to confirm its family.
CONFIRMED_FROM = 0.6
TRIPLE = 3


def paragraphs(docs: DataFrame) -> DataFrame:
    """The non-empty lines of all documents, with their words; null texts have none."""
    lines = docs.select(*text_key(), F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    return lines.select("key_id", "key_text", "paragraph",
                        words(ascii_folded(F.col("line")), NON_ALPHANUMERIC).alias("words")).where(F.size("words") > 0)


def _terms(tokens: Column) -> Column:
    """Words and pairs of neighbouring words."""
    return let(tokens, lambda w: F.concat(w, F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1)))))


def _triples(tokens: Column) -> Column:
    return F.array_distinct(gram_hashes(F.transform(tokens, lambda x: F.xxhash64(x)), TRIPLE))


def _similarity(tokens: Column, text: str) -> Column:
    """The share of a template's word triples that occur among the tokens."""
    template = _triples(words(ascii_folded(F.lit(text)), NON_ALPHANUMERIC))
    return F.size(F.array_intersect(_triples(tokens), template)) / F.size(template)


def template_triples(spark: SparkSession) -> list[tuple[str, list[int]]]:
    """The family and the hashed word triples of each template."""
    texts = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(text).alias("text"))
                      for family, texts in TEMPLATES.items() for text in texts])
    rows = spark.range(1).select(F.inline(texts))
    return [tuple(r) for r in rows.select(
        "family", _triples(words(ascii_folded(F.col("text")), NON_ALPHANUMERIC))).collect()]


def _longs(values: list[int]) -> str:
    """The values as SQL literals, parsed as one text instead of one column for each."""
    return ", ".join(f"{v}L" for v in values)


def _nearest(tokens: Column, templates: list[tuple[str, list[int]]]) -> Column:
    """The template that fits best, the longer one of equals: ``similarity``, ``size``, ``family`` and ``triples``."""
    return let(_triples(tokens), lambda own: F.array_max(F.array(*[
        F.struct((F.size(F.array_intersect(own, F.expr(f"array({_longs(triples)})"))) / len(triples)).alias("similarity"),
                 F.lit(len(triples)).alias("size"), F.lit(family).alias("family"),
                 F.expr(f"array({_longs(triples)})").alias("triples")) for family, triples in templates])))


def wrapped_notices(rows: DataFrame, templates: list[tuple[str, list[int]]]) -> DataFrame:
    """Notices that spread over several lines: columns of ``rows`` with the first line's number, and ``nearest``.

    Every full line of a notice holds word triples of its template. Such lines are put
    together again if at most two others lie between them, and compared as a whole.
    Notices that one line holds alone are left to that line.
    """
    known = sorted({t for _, triples in templates for t in triples})
    pieces = rows.withColumn("triples", _triples(F.col("words"))).where(F.expr(f"exists(triples, t -> t IN ({_longs(known)}))"))
    pieces = pieces.groupBy("key_id", "key_text", "paragraph").agg(
        F.first("words").alias("words"), F.count(F.lit(1)).alias("copies"))
    in_text = Window.partitionBy("key_id", "key_text").orderBy("paragraph")
    apart = F.coalesce(F.col("paragraph") - F.lag("paragraph").over(in_text) > 3, F.lit(True))
    joined = (pieces.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_text))
              .groupBy("key_id", "key_text", "run").agg(
                  F.array_sort(F.collect_list(F.struct("paragraph", "words"))).alias("lines"), F.min("copies").alias("copies"))
              .where(F.size("lines") > 1).withColumn("words", F.flatten("lines.words")))
    joined = joined.withColumn("nearest", _nearest(F.col("words"), templates))
    alone = F.exists("lines.words", lambda line: F.size(F.array_intersect(
        _triples(line), F.col("nearest.triples"))) >= CONFIRMED_FROM * F.col("nearest.size"))
    return joined.where((F.col("nearest.similarity") >= CONFIRMED_FROM) & ~alone).select(
        "key_id", "key_text", F.get("lines.paragraph", F.lit(0)).alias("paragraph"), "words", "nearest",
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def _with_features(rows: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    return hashing.transform(rows.withColumn("terms", _terms(F.col("words")))).drop("terms")


def training_rows(rows: DataFrame) -> DataFrame:
    """Labelled word lists: each template whole and cut short at either end, and ordinary paragraphs.

    The ordinary ones are those with the lowest hashes, without any that resemble a template.
    """
    spark = rows.sparkSession
    texts = F.array(*[F.struct(F.lit(float(FAMILIES.index(family))).alias("label"), F.lit(text).alias("text"))
                      for family, texts in TEMPLATES.items() for text in texts])
    whole = spark.range(1).select(F.inline(texts)).select(
        "label", words(ascii_folded(F.col("text")), NON_ALPHANUMERIC).alias("words"))
    n = F.size("words")
    cuts = F.sequence(F.lit(0), F.floor(n / 5).cast("int"))
    cut = (whole.withColumn("start", F.explode(cuts)).withColumn("end", F.explode(cuts))
           .select("label", F.slice("words", F.col("start") + 1, n - F.col("start") - F.col("end")).alias("words"),
                   F.lit(1.0 * BACKGROUND / 100).alias("weight")))
    resembles = F.greatest(*[_similarity(F.col("words"), t) for texts in TEMPLATES.values() for t in texts])
    ordinary = (rows.select("words").orderBy(F.xxhash64("words")).limit(BACKGROUND * 3 // 2)
                .where(F.coalesce(resembles, F.lit(0)) < CONFIRMED_FROM / 2)
                .select(F.lit(0.0).alias("label"), "words", F.lit(1.0).alias("weight")))
    return cut.union(ordinary)


def _best_family(probability: Column) -> Column:
    """The likeliest licence family, leaving aside the class for none, as a struct of ``p`` and ``family``."""
    return F.array_max(F.array(*[F.struct(F.get(probability, i).alias("p"), F.lit(name).alias("family"))
                                 for i, name in enumerate(FAMILIES) if i]))


def train(rows: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability from which a family is accepted.

    A third of the ordinary paragraphs is held out; hardly one in a thousand of
    them may reach that probability.
    """
    labelled = materialize(_with_features(training_rows(rows)), "licence-training")
    held_out = (F.col("label") == 0) & (F.pmod(F.xxhash64("words", F.lit("held out")), F.lit(3)) == 0)
    model = LogisticRegression(regParam=1e-4, maxIter=60, weightCol="weight", family="multinomial").fit(
        labelled.where(~held_out))
    scored = model.transform(labelled.where(held_out)).select(_best_family(vector_to_array("probability"))["p"].alias("p"))
    reached = scored.agg(F.percentile("p", F.lit(0.999))).first()[0]
    return model, max(0.5, reached or 0.0)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per line in which the classifier sees a licence notice, and per notice wrapped over several lines.

    ``key_id`` and ``key_text`` (see ``text_key``), ``paragraph`` (number of the first
    line), ``family``, ``probability`` of the likeliest family, ``similarity`` to the
    family's nearest template, and ``confirmed``. A template of another family that
    fits better overrules the classifier. Lines of the class for none are left out.
    """
    rows = paragraphs(docs)
    model, accepted_from = train(rows)
    templates = template_triples(docs.sparkSession)

    def scored(rows: DataFrame, *more: str) -> DataFrame:
        return model.transform(_with_features(rows)).select(
            "key_id", "key_text", "paragraph", "words", *more, _best_family(vector_to_array("probability")).alias("best"))

    likely = scored(rows).where(F.col("best.p") >= accepted_from).withColumn("nearest", _nearest(F.col("words"), templates))
    wrapped = scored(wrapped_notices(rows, templates), "nearest")
    found = likely.select(*wrapped.columns).union(wrapped)
    confirmed = F.col("nearest.similarity") >= CONFIRMED_FROM
    own = F.lit(None).cast("double")
    for family, texts in TEMPLATES.items():
        fit = F.array_max(F.array(*[_similarity(F.col("words"), text) for text in texts]))
        own = F.when(F.col("best.family") == family, fit).otherwise(own)
    return found.select(
        "key_id", "key_text", "paragraph", F.when(confirmed, F.col("nearest.family")).otherwise(F.col("best.family")).alias("family"),
        F.col("best.p").alias("probability"), F.when(confirmed, F.col("nearest.similarity")).otherwise(own).alias("similarity"),
        confirmed.alias("confirmed"))
