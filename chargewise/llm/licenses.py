"""License notices in documents, found by diagonal voting.

All runs of three words of every text are hashed and joined with the runs of the license
templates. A hit votes for its diagonal, the place in the document where the template would
start. Neighbouring diagonals are merged, since an inserted or dropped word shifts the rest
of a notice, and a span counts once enough of the template's runs stand in it in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.llm.common import KEY, documents, keyed, split_words

#: Words in a hashed run.
RUN = 3
#: Diagonals this close belong to one notice.
DRIFT = 3
#: Share of a template's runs that a notice must have.
ENOUGH = 0.6
#: All but digits, small letters and whatever is not ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license whenever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or characteristic sentences of license notices, as they are written.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at": "apache-2",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for "
    "any damages arising from the use of this software": "zlib",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "bsl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "epl",
    "Licensed under a Creative Commons Attribution license": "cc-by",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Licensed under a Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "All rights reserved": "all-rights-reserved",
}


def _runs(words: Column) -> Column:
    """Two independent hashes of every run of words: one to join on, one to verify with."""
    run = lambda i: [F.get(words, i + k) for k in range(RUN)]
    return F.when(
        F.size(words) >= RUN,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - RUN),
            lambda i: F.struct(F.xxhash64(*run(i)).alias("h"), F.hash(*run(i)).alias("check")),
        ),
    )


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(t, label, exact) for known, exact in ((PHRASES, True), (NOTICES, False)) for t, label in known.items()]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "template int, text string, label string, exact boolean")
    words = table.select("template", "label", "exact", split_words(F.lower("text"), SEPARATORS).alias("words"))
    return words.select("template", "label", "exact", F.size("words").alias("length"), F.posexplode(_runs(F.col("words"))).alias("at", "run")).select(
        "template", "label", "exact", "length", "at", "run.*"
    )


def license_spans(docs: DataFrame) -> DataFrame:
    """One row per notice found: the row key, ``label``, ``exact`` (a phrase, word for word),
    ``first_word``, ``last_word`` and ``coverage``, the share of the template that was found in
    its order. Many licenses share sentences: of notices that overlap, the one counts that has
    the most of its template's runs, less those it misses. Exact phrases always count."""
    words = split_words(F.lower("text"), SEPARATORS)
    runs = keyed(docs).select(*KEY, words.alias("words")).select(*KEY, F.posexplode(_runs(F.col("words"))).alias("place", "run"))
    votes = (
        runs.select(*KEY, "place", "run.*")
        .join(F.broadcast(_templates(docs.sparkSession)), ["h", "check"])
        .select(*KEY, "template", "label", "exact", "length", "at", "place", (F.col("place") - F.col("at")).alias("diagonal"))
        .dropDuplicates([*KEY, "template", "at", "place"])
    )
    order = Window.partitionBy(*KEY, "template").orderBy("diagonal", "at")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(DRIFT), F.lit(True))
    read = Window.partitionBy(*KEY, "template", "notice").orderBy("place", "at").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        votes.withColumn("new", apart.cast("int"))
        .withColumn("notice", F.sum("new").over(order))
        .withColumn("in_order", F.coalesce(F.col("at") > F.max("at").over(read), F.lit(True)))
        .where("in_order")
        .groupBy(*KEY, "template", "label", "exact", "length", "notice")
        .agg(F.count("*").alias("found"), F.min("place").alias("first_word"), (F.max("place") + (RUN - 1)).alias("last_word"))
        .withColumn("coverage", F.col("found") / (F.col("length") - (RUN - 1)))
        .where((F.col("coverage") == 1) | (~F.col("exact") & (F.col("coverage") >= ENOUGH)))
    )
    before = Window.partitionBy(*KEY, "exact").orderBy("first_word", "last_word", "template").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*KEY, "exact").orderBy("first_word", "last_word", "template")
    best = Window.partitionBy(*KEY, "exact", "place").orderBy(F.desc(2 * F.col("found") - F.col("length")), F.desc("coverage"), "template")
    return (
        spans.withColumn("new", F.coalesce(F.col("exact") | (F.col("first_word") > F.max("last_word").over(before)), F.lit(True)).cast("int"))
        .withColumn("place", F.sum("new").over(upto))
        .withColumn("n", F.row_number().over(best))
        .where("n = 1")
        .select(*KEY, "label", "exact", "first_word", "last_word", "coverage")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: ``n_words``; number, first and last word of the exact phrases; their
    labels and those of all notices, sorted and comma-joined; and ``score``, the best
    coverage. Documents without a notice, null and empty texts have no labels and score 0."""
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    exact = lambda column: F.when(F.col("exact"), F.col(column))
    found = license_spans(docs).groupBy(*KEY).agg(
        F.count(exact("label")).alias("n_base"),
        F.min(exact("first_word")).cast("long").alias("first_word"),
        F.max(exact("first_word")).cast("long").alias("last_word"),
        labels(exact("label")).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    counted = keyed(docs).select("doc_id", *KEY, F.size(split_words(F.lower("text"), SEPARATORS)).cast("long").alias("n_words"))
    return counted.join(found, KEY, "left").select(
        "doc_id", "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(documents(spark, data_dir))
