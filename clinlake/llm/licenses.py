"""Find licence notices in texts by diagonal voting, with DataFrame functions only.

Every run of ``GRAM`` words of a text is joined by its hash to the places of the same run in known notices.  A copied
notice keeps the distance between its places in the text and in the notice, so hits are gathered by that
distance, their diagonal.  A word put in or left out shifts the rest of the notice to a neighbouring diagonal;
neighbours are merged.  A notice is found if the hits, compared word by word, cover enough of its words.

Hits are gathered by text, not by row: copies of a text add nothing to what is shuffled.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Short phrases that name a licence wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wordings of common notices.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]

GRAM = 3
LEAST_COVERED = 0.8
SHIFT = 2
SIGNS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case, an empty one for null.

    Characters beyond ASCII change too, but only the Kelvin sign would become an ASCII letter.
    """
    return F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\N{KELVIN SIGN}"), F.lit("\N{ANGSTROM SIGN}")))


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased: runs of ASCII letters and digits and of characters beyond ASCII."""
    return F.array_remove(F.split(_lowered(text), SIGNS), "")


def _runs(words: str) -> Column:
    """From each place of the column ``words`` on, ``GRAM`` words; those of the last places end with nulls."""
    later = [F.slice(words, i + 1, F.size(words)).alias(f"w{i}") for i in range(1, GRAM)]
    return F.arrays_zip(F.col(words).alias("w0"), *later)


def _places(phrase: str, label: str) -> Column:
    """``label`` and the place, counted from 0, wherever the words of ``phrase`` follow one another in the column ``words``."""
    first, *rest = phrase.split()

    def here(word: Column, i: Column) -> Column:
        found = reduce(and_, [F.get("words", i + n) == w for n, w in enumerate(rest, 1)], word == first)
        return F.when(found, F.struct(F.lit(label).alias("label"), i.alias("start")))

    # Few texts have the phrase, and a search of the text is quicker than a look at each word.
    seen = F.rlike(_lowered(F.col("text")), F.lit(SIGNS.join([first, *rest])))
    return F.when(seen, F.array_compact(F.transform("words", here))).otherwise(F.expr("array()"))


def _found(texts: DataFrame, notices: DataFrame, least_covered: float) -> DataFrame:
    """``k1``, ``k2`` and ``found``: label, start, end and share covered of each notice in the texts (k1, k2, text)."""
    run = [f"w{i}" for i in range(GRAM)]

    def runs(worded: DataFrame, place: str) -> DataFrame:
        listed = worded.select(*[c for c in worded.columns if c != "words"], F.posexplode(_runs("words")).alias(place, "run"))
        return listed.where(f"run.{run[-1]} is not null").select("*", F.xxhash64(*[f"run.{w}" for w in run]).alias("hash"))

    listed = notices.select("label", words_of(F.col("text")).alias("words")).distinct()
    known = runs(listed.select(F.xxhash64("label", "words").alias("notice"), "label", F.size("words").alias("length"), "words"), "place")
    texts = texts.select("k1", "k2", words_of(F.col("text")).alias("words"))
    # The notices are a short list from the caller.
    hits = runs(texts, "at").join(F.broadcast(known.withColumnRenamed("run", "known")), "hash").where("run = known")

    text = ["k1", "k2", "notice", "label", "length"]
    diagonals = hits.groupBy(*text, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("end"))
    along = Window.partitionBy("k1", "k2", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(False))
    marked = diagonals.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(along))
    # No more places than the notice has words, however many diagonals merge.
    merged = marked.select(*text, "group", "start", "end", F.explode("places").alias("place")).groupBy(*text, "group").agg(
        F.array_sort(F.collect_set("place")).alias("places"), F.min("start").alias("start"), (F.max("end") + GRAM).alias("end"))
    steps = F.transform("places", lambda p, i: F.when(i == 0, GRAM).otherwise(F.least(F.lit(GRAM), p - F.get("places", i - 1))))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + step) / F.col("length")
    return merged.select("k1", "k2", F.struct("label", "start", "end", covered.alias("covered")).alias("hit")).where(
        F.col("hit.covered") >= least_covered).groupBy("k1", "k2").agg(F.array_sort(F.collect_set("hit")).alias("found"))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, phrases: dict[str, str] | None = None,
                  least_covered: float = LEAST_COVERED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_words``, ``phrases`` and ``notices`` of every row.

    ``phrases`` lists the label and start of every place where a phrase stands.  ``notices`` lists the label, start, end
    (exclusive) and share of the notice's words covered, for each notice of which ``least_covered`` was found.  Words count
    from 0.  Null and empty texts have no words and empty lists.  Repeated rows are kept, other columns are dropped.
    Notices of fewer than three words are never found; list such wordings as phrases.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).select(
        "id", "text", F.xxhash64("text").alias("k1"), F.hash("text").alias("k2"))
    known = docs.sparkSession.createDataFrame(NOTICES if notices is None else notices, "label string, text string")
    listed = [_places(phrase, label) for phrase, label in (PHRASES if phrases is None else phrases).items()]
    none = F.expr("cast(array() as array<struct<label: string, start: int>>)")
    counted = rows.withColumn("words", words_of(F.col("text"))).select(
        "id", "k1", "k2", F.size("words").cast("long").alias("n_words"), F.concat(none, *listed).alias("phrases"))
    found = counted.join(_found(rows.select("k1", "k2", "text"), known, least_covered), ["k1", "k2"], "left")
    empty = F.expr("cast(array() as array<struct<label: string, start: int, end: int, covered: double>>)")
    return found.select(F.col("id").alias(id_column), "n_words", "phrases", F.coalesce("found", empty).alias("notices"))
