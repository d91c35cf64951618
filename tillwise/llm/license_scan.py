"""Licence notices in documents, found paragraph by paragraph.

A multinomial logistic regression on hashed word n-grams is trained on wordings
of licence notices and on ordinary paragraphs of the corpus.  How sure it must be
is calibrated on ordinary paragraphs that it has not seen: below that it answers
``unknown``.  A prediction counts only if the paragraph also holds most of the
word pairs of one of the family's wordings.  Notices are often wrapped, so runs
of neighbouring lines are read as paragraphs too.  Others stand amid much other
text, so longer paragraphs are read in windows around each word that notices have.
Of readings that overlap, the one nearest to a wording is reported.  All steps are DataFrame operations and
Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

#: Usual wordings of notices, by family.
WORDINGS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "You may not use this file except in compliance with the Apache License",
                   "This project is distributed under the terms of the Apache License 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD license", "This software is distributed under the 3-clause BSD license"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it under the terms of the GNU General Public License",
            "Released under the GNU GPL version 2 or later"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Released under the Mozilla Public License 2.0"],
}
UNKNOWN = "unknown"
#: Notices of licences outside the families, which count as unknown.
OTHERS = [
    "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License",
    "This work is licensed under the GNU Lesser General Public License, version 3",
    "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License",
    "This work is licensed under the GNU Affero General Public License, version 3",
    "This work is licensed under the GNU Free Documentation License, version 1.3",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Distributed under the Boost Software License, Version 1.0", "Licensed under the European Union Public Licence",
    "The contents of this file are subject to the terms of the Common Development and Distribution License",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "Licensed under CC BY-ND 4.0", "Licensed under CC BY-NC-SA 4.0", "Licensed under CC BY-NC-ND 4.0",
]
#: What puts a work under a licence with a name, in words joined by blanks.
GRANT = (r"\b(licen[cs]ed|released|distributed|published|available|redistribute)( \S+){0,8}? under (the |an? )?"
         r"(terms (and conditions )?of (the |an? )?)?(?!(licen[cs]e|terms|the|this|that|an?)\b)\S+( \S+){0,6}? licen[cs]e\b")
#: A word that every wording has at least one of; other paragraphs can't match a wording.
MARKS = r"(?i)\b(licen[cs]ed?|redistribut\w*|permission)\b"
#: Ordinary paragraphs to learn from and, as many again, to calibrate on.
ORDINARY = 1000
#: Share of a wording's word pairs that a notice must hold.
COMMON = 0.6
FEATURES = 1 << 13
#: Words on either side of a mark that may belong to its notice; no wording is longer.
REACH = 20
#: Words of a paragraph that is read as a whole; and the words before and after a mark that make its windows.
WHOLE, WINDOWS = 30, ((6, 12), (20, 20))


def words(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*"), F.lit(0))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph_no, paragraph``: the lines of every text that aren't blank."""
    return (docs.select("doc_id", F.posexplode(F.split("text", r"\r?\n")).alias("paragraph_no", "paragraph"))
            .where(F.col("paragraph").rlike(r"\S")))


def in_windows(runs: DataFrame) -> DataFrame:
    """Add ``begin`` and ``end``, counted in lines; a long ``paragraph`` becomes several, one for each window.

    Within one line, windows begin and end at fractions of it.
    """
    size = F.size("tokens")
    marks = F.filter(F.transform("tokens", lambda token, i: F.when(token.rlike(MARKS), i)), lambda i: i.isNotNull())

    def window(mark: Column, before: int, after: int) -> Column:
        first, last = F.greatest(mark - before, F.lit(0)), F.least(mark + after + 1, size)
        place = lambda word, whole: F.col("paragraph_no") + F.when(F.col("n_lines") == 1, word / size).otherwise(whole)
        return F.struct(place(first, F.lit(0)).cast("double").alias("begin"), place(last, F.col("n_lines")).cast("double").alias("end"),
                        F.array_join(F.slice("tokens", first + 1, last - first), " ").alias("paragraph"))

    whole = F.struct(F.col("paragraph_no").cast("double").alias("begin"),
                     (F.col("paragraph_no") + F.col("n_lines")).cast("double").alias("end"), "paragraph")
    around = F.flatten(F.transform(marks, lambda mark: F.array(*(window(mark, *extent) for extent in WINDOWS))))
    return runs.withColumn("tokens", F.split("paragraph", r"\s+")).select(
        "row", "doc_id", "paragraph_no", "n_lines", F.inline(F.when(size <= WHOLE, F.array(whole)).otherwise(around)))


def runs_of_lines(docs: DataFrame) -> DataFrame:
    """``row, doc_id, paragraph_no, n_lines, paragraph``: lines that hold a mark, alone and with those around them.

    Lines belong together while fewer than ``REACH`` words stand between them and the mark's line, however
    many lines these words take.  A line without letters and digits, such as a blank one, ends a run.
    """
    lines, no_line = F.split("text", r"\r?\n"), F.lit(0)

    def tokens(line: Column) -> Column:
        return F.filter(F.split(line, r"\s+"), lambda token: token.rlike(r"[\p{L}\p{N}]"))

    def near(side: str, marks: bool) -> Column:
        """How many lines of ``side``, the nearest first, belong to the mark's line."""
        start = F.struct(no_line.alias("n"), no_line.alias("words"), F.lit(True).alias("open"))

        def add(seen: Column, line: Column) -> Column:
            own = F.size(line["tokens"])
            open_ = seen["open"] & (own > 0) & (seen["words"] < REACH) & (F.lit(marks) | ~line["marked"])
            return F.struct((seen["n"] + open_.cast("int")).alias("n"), (seen["words"] + own).alias("words"), open_.alias("open"))

        return F.aggregate(side, start, add, lambda seen: seen["n"])

    def read(side: Column) -> Column:
        return F.transform(side, lambda line: F.struct(tokens(line).alias("tokens"), line.rlike(MARKS).alias("marked")))

    # Every line that belongs to a run has a word, so no more than REACH lines do on either side.
    around = F.transform(lines, lambda line, i: F.when(line.rlike(MARKS), F.struct(
        line.alias("line"), F.reverse(F.slice(lines, F.greatest(i + 1 - REACH, F.lit(1)), F.least(i, F.lit(REACH)))).alias("above"),
        F.slice(lines, i + 2, REACH).alias("below"))))
    marked = (docs.where(F.col("text").rlike(MARKS)).withColumn("row", F.monotonically_increasing_id())
              .select("row", "doc_id", F.posexplode(around).alias("at", "around")).where("around is not null")
              .select("row", "doc_id", "at", "around.line", tokens(F.col("around.line")).alias("own"),
                      read(F.col("around.above")).alias("above"), read(F.col("around.below")).alias("below")))
    # A run with several marks is read from the first one.
    marked = marked.withColumn("n_above", near("above", marks=False)).withColumn("n_below", near("below", marks=True))

    def first(words: Column, n: int) -> Column:
        return F.slice(words, 1, n)

    def last(words: Column, n: int) -> Column:
        return F.slice(words, F.greatest(F.size(words) - n + 1, F.lit(1)), n)

    def run(up: Column, down: Column) -> Column:
        own = F.when(up == 0, last(F.col("own"), 2 * REACH)).when(down == 0, first(F.col("own"), 2 * REACH)).otherwise(F.col("own"))
        before = F.flatten(F.reverse(F.transform(F.slice("above", F.lit(1), up), lambda line: last(line["tokens"], REACH))))
        after = F.flatten(F.transform(F.slice("below", F.lit(1), down), lambda line: first(line["tokens"], REACH)))
        text = F.when((up == 0) & (down == 0), F.col("line")).otherwise(F.array_join(F.concat(before, own, after), " "))
        return F.struct((F.col("at") - up).alias("paragraph_no"), (up + down + 1).alias("n_lines"), text.alias("paragraph"))

    runs = F.flatten(F.transform(F.sequence(no_line, F.col("n_above")), lambda up: F.transform(
        F.sequence(no_line, F.col("n_below")), lambda down: run(up, down))))
    return marked.select("row", "doc_id", F.inline(runs)).where(F.col("paragraph").rlike(MARKS))


def nearest(found: DataFrame) -> DataFrame:
    """Of notices that overlap, the one with the largest ``common``, then the shortest.

    Notices of two families may share a line where one ends and the other begins;
    an unknown one shares none with a nearer one.
    """
    notice = F.struct((-F.col("common")).alias("order"), "n_lines", (F.col("end") - F.col("begin")).alias("length"),
                      "begin", "end", "paragraph_no", "family", "probability", "common")

    def clash(a: Column, b: Column) -> Column:
        overlap = (a["begin"] < b["end"]) & (b["begin"] < a["end"])
        inside = (a["begin"] <= b["begin"]) & (b["end"] <= a["end"])
        around = (b["begin"] <= a["begin"]) & (a["end"] <= b["end"])
        return overlap & (inside | around | (a["family"] == b["family"]) | (b["family"] == UNKNOWN))

    rows = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(notice)).alias("all"))
    kept = F.aggregate("all", F.slice("all", 1, 0), lambda kept, new: F.when(
        F.exists(kept, lambda old: clash(old, new)), kept).otherwise(F.concat(kept, F.array(new))))
    return rows.select("doc_id", F.inline(kept)).select("doc_id", "paragraph_no", "family", "probability", "common")


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``words`` and sparse counts of single words and word pairs."""
    rows = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows.withColumn("words", words(F.col("paragraph"))))
    rows = rows.withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(rows)


def wordings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f, w) for f, all_ in {**WORDINGS, UNKNOWN: OTHERS}.items() for w in all_],
                                 "family string, paragraph string")


def with_shares(rows: DataFrame) -> DataFrame:
    """Add ``shares``: for each family in order, then others, the largest share of a wording's word pairs in ``pairs``."""
    own = NGram(n=2, inputCol="words", outputCol="own").transform(
        wordings(rows.sparkSession).withColumn("words", words(F.col("paragraph")))).groupBy("family").agg(
            F.collect_list("own").alias("own"))
    place = F.array_position(F.array(*map(F.lit, [*WORDINGS, UNKNOWN])), F.col("family"))
    own = own.agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), "own")))["own"].alias("own"))
    return rows.crossJoin(F.broadcast(own)).withColumn("shares", F.transform("own", lambda family: F.array_max(F.transform(
        family, lambda pairs: F.size(F.array_intersect(pairs, F.col("pairs"))) / F.size(F.array_distinct(pairs)))))).drop("own")


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and how probable a family must be to be named."""
    spark = docs.sparkSession
    # Lines next to a mark may be the rest of a wrapped notice.
    unmarked = docs.select("doc_id", F.explode(F.split("text", r"\n\s*?\n")).alias("text")).where(~F.col("text").rlike(MARKS))
    marked = paragraphs(docs.where(F.col("text").rlike(MARKS))).where(F.col("paragraph").rlike(MARKS))

    def some(rows: DataFrame) -> DataFrame:
        return (rows.select(F.substring("paragraph", 1, 2000).alias("paragraph")).withColumn("order", F.xxhash64("paragraph"))
                .dropDuplicates(["order"]).orderBy("order").limit(2 * ORDINARY))

    # Lines with a mark are ordinary if they hold little of any notice; more may be a part of a wrapped one.
    apart = with_shares(with_features(some(marked))).where(F.array_max("shares") < COMMON / 2).select("paragraph", "order")
    ordinary = cut_lineage(some(paragraphs(unmarked)).unionByName(apart)).withColumn("held", F.col("order") % 2 == 0)
    families = F.array(*map(F.lit, [*WORDINGS, UNKNOWN]))
    # Notices stand within sentences and with other words around them.
    around = F.explode(F.array(*(F.concat(F.lit(a), "paragraph", F.lit(b)) for a, b in (
        ("", "."), ("", ". All rights reserved."), ("Copyright the authors. ", "."), ("Note: ", ", see the file.")))))
    known = wordings(spark).select("family", around.alias("paragraph"), F.lit(10.0).alias("weight"))
    sample = known.unionByName(ordinary.where("not held").select(
        F.lit(UNKNOWN).alias("family"), "paragraph", F.lit(1.0).alias("weight")))
    sample = with_features(sample).withColumn("label", (F.array_position(families, F.col("family")) - 1).cast("double"))
    model = LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial", weightCol="weight").fit(sample)
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(WORDINGS)))
    others = wordings(spark).where(F.col("family") == UNKNOWN).select(F.concat(F.lit("Notice. "), "paragraph").alias("paragraph"))
    held = ordinary.where("held").select("paragraph").unionByName(others)
    seen = model.transform(with_features(held)).agg(F.max(best)).first()[0]
    return model, max(0.5, seen or 0.0)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph_no, family, probability, common`` for each licence notice in ``docs``.

    ``paragraph_no`` is the line, from 0, on which the notice begins.
    ``common`` is the largest share of a wording's word pairs that the paragraph
    holds.  Notices that resemble another licence more than the predicted family,
    or grant a licence but fit no family, are ``unknown``; their ``common`` refers
    to the wordings of other licences.  Null and blank texts have no notices;
    repeated rows each report theirs; extra columns are ignored.
    """
    model, least = train(docs)
    chances = vector_to_array("probability")
    names = F.array(*map(F.lit, WORDINGS))
    found = (with_shares(model.transform(with_features(in_windows(runs_of_lines(docs)))))
             .withColumn("others", F.element_at("shares", -1)).withColumn("unlisted", F.element_at(chances, -1))
             .withColumn("probability", F.slice(chances, 1, len(WORDINGS)))
             .withColumn("place", F.array_position("probability", F.array_max("probability")).cast("int"))
             .withColumn("probability", F.array_max("probability")).withColumn("common", F.element_at("shares", F.col("place")))
             .withColumn("fits", (F.col("probability") >= least) & (F.col("common") >= COMMON) & (F.col("common") >= F.col("others")))
             .where(F.col("fits") | (F.col("others") >= COMMON) | F.array_join("words", " ").rlike(GRANT)))
    return nearest(found.select(
        "row", "doc_id", "paragraph_no", "n_lines", "begin", "end", F.when(F.col("fits"), F.element_at(names, F.col("place"))).otherwise(UNKNOWN)
        .alias("family"), *(F.when(F.col("fits"), F.col(a)).otherwise(F.col(b)).alias(a)
                            for a, b in (("probability", "unlisted"), ("common", "others")))))
