"""License scans: find license texts and notices in documents with MinHash bands over text windows.

The templates are full texts of short licenses and the notices by which texts declare longer ones.
Texts are cut into overlapping windows as long as a notice.  A window and a notice
are compared when they agree in one of ``BANDS`` minima of hashed three-word
shingles.  A window starts within an eighth of a notice's length of it, so the two share at
least 60 percent of their shingles and agree in some band with a probability
above 0.999.  The match counts if the text around the window holds at
least ``MIN_CONTAINED`` of the notice's shingles.  Of several matches that begin at the same word, as a
license and its opening sentence do, the one with the most shingles counts.

A window can only agree with a notice in a band if it holds the shingle that is
the notice's minimum there, so texts that hold none of these few shingles are never cut into
windows.  License tags (SPDX-License-Identifier) are read as they stand, with every license
of their expression.  Words are runs of a-z and 0-9 in lower case.  Null and empty texts match nothing.
Rows that repeat an id are reported together.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.llm.license_texts import FULL_TEXTS

SHINGLE_WORDS = 3
BANDS = 8
MIN_CONTAINED = 0.9

#: SPDX identifiers and the notices by which texts usually declare these licenses.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS"),
    ("EPL-1.0", "are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License v. 2.0"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License v2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
    # The titles that head the full texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED"),
]
# The part of the GNU headers that tells the licenses and their versions apart.
NOTICES += [(f"{short}-{version if '.' in version else version + '.0'}",
             f"terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License")
            for short, name, versions in [("GPL", "General", "23"), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", "3")]
            for version in versions]
NOTICES += [(f"CC-{short}-{version[:3]}", f"licensed under {article} Creative Commons {name} {version} License")
            for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                                ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                                ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
            for version in ["4.0 International", "3.0 Unported"] for article in ["a", "the"]]

TEMPLATES = NOTICES + list(FULL_TEXTS.items())

_TAG = r"(?i)\bSPDX-License-Identifier:"
_EXPRESSION = r"^[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"


def _shingles(text: Column) -> Column:
    """Hashes of a text's three-word shingles, in order."""
    def of(words: Column) -> Column:
        return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))),
                           lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    # As a variable of the outer function, the split text is made once, not once per word.
    return F.get(F.transform(F.array(F.split(F.lower(text), "[^a-z0-9]+")), of), F.lit(0))


def _minima(shingles: Column) -> Column:
    def lowest(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))

    return F.array(*[lowest(band) for band in range(BANDS)])


def _windows(size: int) -> Column:
    """Overlapping windows of the array ``all``; with each goes the text around it that a whole notice may cover."""
    step = max(size // 4, 1)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all"), F.lit(1)), F.lit(step))
    return F.transform(starts, lambda i: F.struct(
        F.greatest(i - step, F.lit(1)).alias("at"), F.slice("all", i, size).alias("window"),
        F.slice("all", F.greatest(i - step, F.lit(1)), size + 2 * step).alias("near")))


def _start() -> Column:
    """Where in ``near`` the notice ``own`` starts: the earliest place on which a fifth of its shingles agree.

    A word added or left out near the notice's start moves that place by one.
    """
    starts = F.filter(F.transform("near", lambda s, i: F.when(F.array_contains("own", s), i - F.array_position("own", s) + 1)), lambda x: x.isNotNull())

    def earliest(found: Column) -> Column:
        return F.array_min(F.filter(F.array_distinct(found), lambda x: F.size(F.filter(found, lambda y: y == x)) * 5 >= F.size("own")))

    return F.get(F.transform(F.array(starts), earliest), F.lit(0))


def _tags(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every license of every license tag, with the place of the tag's first word."""
    def n_words(part: Column, i: Column) -> Column:
        # A later part follows a colon; the split leaves an empty string at each end that is not a word's.
        return F.size(F.split(F.lower(F.when(i == 0, part).otherwise(F.concat(F.lit(":"), part))), "[^a-z0-9]+")) - F.when(i == 0, 1).otherwise(2)

    names = F.split(F.regexp_replace(F.regexp_extract("part", _EXPRESSION, 1), r"[ \t]WITH[ \t]+[^ \t)]+", ""), r"[() \t]+(?:(?:AND|OR)[() \t]+)?")
    before = F.aggregate(F.slice("sizes", 1, F.col("i")), F.lit(0), lambda a, n: a + n) + 3 * (F.col("i") - 1)
    return (docs.where(F.col(text).rlike(_TAG)).select(F.col(key).alias("id"), F.split(text, _TAG).alias("parts"))
            .select("id", F.transform("parts", n_words).alias("sizes"), F.posexplode("parts").alias("i", "part")).where("i > 0")
            .select("id", F.explode(names).alias("license"), (before + 1).alias("at"))
            .withColumn("license", F.regexp_replace("license", r"\.+$", "")).where("license != ''"))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and license: ``key``, ``license``, the ``first_word`` of its best notice and how much is ``contained``."""
    spark = docs.sparkSession
    known = (spark.createDataFrame(notices, "license string, notice string").withColumn("own", _shingles(F.trim(F.regexp_replace("notice", r"[^A-Za-z0-9]+$", ""))))
             .where(F.size("own") > 0).withColumn("minima", _minima(F.col("own"))).select("license", "own", "minima").collect())
    bands = spark.createDataFrame(
        [(len(r.own), band, low, r.license, r.own) for r in known for band, low in enumerate(r.minima)],
        "size int, band int, low long, license string, own array<long>")
    # The shingles behind the minima, a few per notice.
    telling = spark.createDataFrame([(r.own,) for r in known], "own array<long>").select(
        F.explode(F.array(*[F.expr(f"array_min(transform(own, x -> struct(xxhash64(x, {band}) AS h, x AS x))).x") for band in range(BANDS)])).alias("s"))
    telling = F.array(*[F.lit(r.s) for r in telling.distinct().collect()])

    sizes = sorted({len(r.own) for r in known})
    hits = (docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.explode(F.array(_shingles(F.col(text)))).alias("all"))
            .where(F.arrays_overlap("all", telling)).checkpoint())
    windows = None
    for size in sizes:
        around = (hits.select("id", F.explode(_windows(size)).alias("w")).where(F.arrays_overlap("w.window", telling))
                  .select(F.lit(size).alias("size"), "id", "w.*"))
        windows = around if windows is None else windows.unionByName(around)
    contained = F.size(F.array_intersect("own", "near")) / F.size(F.array_distinct("own"))
    return (windows.select("size", "id", "at", "near", F.posexplode(_minima(F.col("window"))).alias("band", "low"))
            .join(F.broadcast(bands), ["size", "band", "low"]).withColumn("contained", contained)
            .where(F.col("contained") >= MIN_CONTAINED).withColumn("at", F.col("at") + F.coalesce(_start(), F.lit(0)))
            .groupBy("id", "at").agg(F.max(F.struct(F.round(F.col("contained") * F.size("own")), "contained", "license")).alias("most"))
            .select("id", "most.license", "at", "most.contained")
            .unionByName(_tags(docs, key, text).withColumn("contained", F.lit(1.0)))
            .groupBy("id", "license").agg(F.max(F.struct("contained", (-F.col("at")).alias("at"))).alias("best"))
            .select(F.col("id").alias(key), "license", (-F.col("best.at") - 1).alias("first_word"), F.col("best.contained").alias("contained")))
