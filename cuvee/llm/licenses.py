"""License notices in documents, found with MinHash bands over text windows.

Documents and license templates are cut into overlapping windows of word pairs.
Each band keeps the least hash of a window's pairs under one hash function.  A
copied window meets its template's in every band; one with a changed word does in
at least one of the BANDS with a chance of 1 - (1 - J) ** BANDS, J being the
Jaccard similarity of the windows.  As every position starts a window, a notice
has many chances.  Each meeting is then verified: the words around it must hold
most of the template's word pairs exactly.  A template shorter than a window is one
window of its own length and must stand in the text as it is.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.personal_data import bind

BANDS = 3
WINDOW = 3
CONTAINMENT = 0.8

# Public license notices, without years, holders and version numbers that vary.  A name
# ending in -text is another notice of the same license.
TEMPLATES: dict[str, str] = {
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                " associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache": "Licensed under the Apache License, Version",
    "GPL": "licensed under the GNU General Public License",
    "GPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                " General Public License as published by the Free Software Foundation",
    "LGPL-text": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as"
                 " published by the Free Software Foundation",
    "AGPL-text": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as"
                 " published by the Free Software Foundation",
    "LGPL": "licensed under the GNU Lesser General Public License",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted"
                " provided that the following conditions are met",
    "MPL": "subject to the terms of the Mozilla Public License",
    "CC-BY": "licensed under a Creative Commons Attribution",
    "CC-BY-NC": "Licensed under CC BY-NC",
    "CC-BY-NC-text": "licensed under a Creative Commons Attribution-NonCommercial",
    "CC-BY-SA-text": "licensed under a Creative Commons Attribution-ShareAlike",
    "CC-BY-SA": "Licensed under CC BY-SA",
    "CC0": "dedicated to the public domain under CC0",
    "AGPL": "licensed under the GNU Affero General Public License",
    "Apache-text": "you may not use this file except in compliance with the License. You may obtain a copy of the"
                   " License at",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
                " hereby granted, provided that the above copyright notice and this permission notice appear in all"
                " copies",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "all-rights-reserved": "All rights reserved",
}

# Word pairs that tell licenses with similar notices apart: one must stand in the notice.
TELLING = {
    "GPL": ["gnu general"],
    "LGPL": ["gnu lesser"],
    "AGPL": ["gnu affero"],
    "CC-BY": ["attribution 1", "attribution 2", "attribution 3", "attribution 4", "attribution license",
              "attribution international"],
    "CC-BY-NC": ["by nc", "attribution noncommercial"],
    "CC-BY-SA": ["by sa", "attribution sharealike"],
    "MIT": ["mit license", "hereby granted"],
    "Apache": ["apache license", "in compliance"],
    "MPL": ["mozilla public"],
}


def word_pairs(text: Column) -> Column:
    """Hash of every two neighbouring words (runs of letters a-z and digits), in lower case."""
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), "[^a-z0-9]+")
    return bind(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda word, i: F.xxhash64(word, F.get(w, i + 1))))


def _band(pairs: Column, band: int) -> Column:
    """Least hash of the window that starts at each pair."""
    def least(pair: Column, i: Column) -> Column:
        return F.least(*[F.xxhash64(F.get(pairs, i + k) if k else pair, F.lit(band)) for k in range(WINDOW)])

    return F.transform(F.slice(pairs, 1, F.greatest(F.size(pairs) - WINDOW + 1, F.lit(0))), least)


def find_licenses(docs: DataFrame, text: str = "text", templates: dict[str, str] | None = None,
                  result: str = "licenses") -> DataFrame:
    """Add the sorted names of the licenses whose notice a text holds.

    A notice counts when at least CONTAINMENT of its word pairs stand together, with
    one that tells it from similar licenses.
    All rows and columns stay; a column named like ``result`` is replaced.
    Null and short texts have no license.  Templates need two words.
    """
    known = templates or TEMPLATES
    rows = (docs.sparkSession.createDataFrame(list(known.items()), "name string, notice string")
            .select("name", word_pairs(F.col("notice")).alias("pairs"))
            .select("name", "pairs", *[_band(F.col("pairs"), b).alias(f"b{b}") for b in range(BANDS)]).collect())
    telling = {r["name"]: r["pairs"] for r in docs.sparkSession.createDataFrame(
        list(TELLING.items()), "name string, words array<string>").select(
        "name", F.flatten(F.transform("words", word_pairs)).alias("pairs")).collect()}

    def license_of(name: str) -> str:
        return name.removesuffix("-text")

    def longs(values) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast("array<long>")

    # The templates are a fixed short list, so their hashes are part of the plan.
    of_band = [longs(sorted({h for r in rows for h in r[f"b{b}"]})) for b in range(BANDS)]

    def holds(pairs: Column, meetings: Column, name: str, notice: list[int]) -> Column:
        """The name, if the template's pairs stand around one of the places."""
        own, size = longs(sorted(set(notice))), len(set(notice))
        marks = telling.get(license_of(name))

        def enough(around: Column) -> Column:
            most = F.size(F.array_intersect(own, around)) >= CONTAINMENT * size
            return most & F.arrays_overlap(around, longs(marks)) if marks else most

        near = F.exists(meetings, lambda at: bind(F.slice(
            pairs, F.greatest(at - len(notice) + 1, F.lit(1)), 2 * len(notice) + WINDOW), enough))
        return F.when(near, F.lit(license_of(name)))

    def stands(pairs: Column, name: str, notice: list[int]) -> Column:
        """The name, if the template's pairs follow each other in the text."""
        def here(pair: Column, i: Column) -> Column:
            return reduce(Column.__and__, [F.get(pairs, i + k) == h for k, h in enumerate(notice[1:], 1)],
                          pair == notice[0])

        return F.when(F.array_contains(pairs, F.lit(notice[0]))
                      & F.array_contains(F.transform(pairs, lambda p, i: F.coalesce(here(p, i), F.lit(False))), True),
                      F.lit(name))

    short = [r for r in rows if len(r["pairs"]) < WINDOW]

    def names(pairs: Column) -> Column:
        whole = F.array_compact(F.array(*[stands(pairs, r["name"], r["pairs"]) for r in short]).cast("array<string>"))
        return F.array_sort(F.array_distinct(F.concat(copied(pairs), whole)))

    def copied(pairs: Column) -> Column:
        def met(band: int) -> Column:
            def places(least: Column) -> Column:
                return bind(F.array_intersect(least, of_band[band]), lambda shared: F.when(
                    F.size(shared) > 0, F.array_compact(F.transform(
                        least, lambda h, i: F.when(F.array_contains(shared, h), i + 1)))
                ).otherwise(F.array().cast("array<int>")))

            return bind(_band(pairs, band), places)

        return bind(F.array_distinct(F.concat(*[met(b) for b in range(BANDS)])), lambda meetings: F.when(
            F.size(meetings) > 0, F.array_compact(F.array(
                *[holds(pairs, meetings, r["name"], r["pairs"]) for r in rows if r not in short]).cast("array<string>"))
        ).otherwise(F.array().cast("array<string>")))

    return docs.withColumn(result, bind(word_pairs(F.col(text)), names))
