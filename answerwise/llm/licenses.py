"""Licence scan: TF-IDF cosine to licence templates, inherited down the directory tree.

Licence files and the licence lines in other files are compared with templates
by the cosine of their TF-IDF vectors over the templates' vocabulary.  A file
without a licence of its own takes that of the nearest directory above it that
holds a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerwise.llm.storage import stored

#: Notices by SPDX identifier: the usual short notice and the opening of the licence text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 Terms and conditions for use, reproduction, and distribution"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution-ShareAlike 4.0 International."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, Creative Commons Attribution-NonCommercial 4.0 International."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
#: Lines that may state a licence.
NOTICE = re.compile(r"licen[sc]|copyright|spdx|redistribut|permission is hereby|released under|creative commons", re.I)
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice|copyright)([.-].*)?$"
WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def _words(line: str) -> list[str]:
    return WORD.findall(line.lower())


class Templates:
    """Unit TF-IDF vectors of the templates over their own vocabulary."""

    def __init__(self, templates: list[tuple[str, str]], document_share: dict[str, float]):
        self.names = [name for name, _ in templates]
        self.place = {w: k for k, w in enumerate(sorted({w for _, text in templates for w in _words(text)}))}
        self.idf = np.array([-np.log(max(document_share.get(w, 0.0), 1e-6)) + 1 for w in self.place])
        self.vectors = np.stack([self.vector(_words(text))[0] for _, text in templates])

    def vector(self, words: list[str]) -> tuple[np.ndarray, int]:
        """Unit vector of the known words, and how many there are."""
        known = [self.place[w] for w in words if w in self.place]
        v = np.bincount(known, minlength=len(self.place)) * self.idf
        return v / (np.linalg.norm(v) or 1.0), len(known)

    def best(self, text: str, whole: bool) -> tuple[str | None, float]:
        """Closest template of a licence file, or of the notice lines of another file."""
        lines = [m[0] for m in re.finditer(r"[^\n]+", text) if NOTICE.search(m[0])]
        name, score = None, 0.0
        for line in lines + [text] * whole:
            v, _ = self.vector(_words(line))
            cosines = self.vectors @ v
            k = int(cosines.argmax())
            if cosines[k] > score:
                name, score = self.names[k], min(float(cosines[k]), 1.0)
        return name, score


def _document_shares(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Share of all files that use each word of the templates."""
    shared = files.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(shared.value, 0)
        for batch in batches:
            for text in batch["text"]:
                for w in shared.value & set(_words(text.as_py() or "")):
                    totals[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array(list(totals.values()), pa.int64())], ["word", "n"])

    rows = files.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    every = files.count()
    return {r["word"]: r["n"] / max(every, 1) for r in rows}


def _parents(folder: Column) -> Column:
    """A folder and all folders above it, the root (an empty path) included."""
    parts = F.filter(F.split(folder, "/"), lambda p: p != "")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))


def scan_licenses(files: DataFrame, least: float = 0.6, templates: list[tuple[str, str]] | None = None,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Licence of every file.

    Columns: the path, ``own_license`` and ``score`` (closest template and its cosine, null below
    ``least``), ``license`` (own or inherited) and ``inherited_from`` (folder of the licence file).
    Several licence files in one folder count by their closest match, ties by name.  Null and empty
    texts have no licence of their own; a null path inherits none.  Repeated rows stay; other columns
    are not read.
    """
    templates = templates or TEMPLATES
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    vocabulary = sorted({w for _, text in templates for w in _words(text)})
    shared = files.sparkSession.sparkContext.broadcast(Templates(templates, _document_shares(rows, vocabulary)))
    name = F.element_at(F.split("path", "/"), -1)
    rows = rows.withColumn("licence_file", F.coalesce(name.rlike(LICENCE_FILE), F.lit(False)))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.best(t.as_py() or "", f.as_py()) for t, f in zip(batch["text"], batch["licence_file"])]
            found = [(n, s) if s >= least else (None, None) for n, s in found]
            yield pa.RecordBatch.from_arrays(
                [batch["path"], batch["licence_file"], pa.array([n for n, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], ["path", "licence_file", "own_license", "score"])

    matched = stored(rows.mapInArrow(match, "path string, licence_file boolean, own_license string, score double")
                     .withColumn("folder", F.regexp_extract("path", "^/*(.*?)/*[^/]*$", 1)))
    roots = stored(matched.where("licence_file AND own_license IS NOT NULL")
                   .groupBy(F.col("folder").alias("root"))
                   .agg(F.max(F.struct("score", "own_license"))["own_license"].alias("license")))
    # by folder, not by file: a crowded folder is looked up once
    above = (matched.select("folder").where("folder IS NOT NULL").distinct()
             .select("folder", F.posexplode(_parents(F.col("folder"))).alias("depth", "root")).join(roots, "root"))
    nearest = stored(above.groupBy(F.col("folder").alias("of")).agg(F.max(F.struct("depth", "root", "license")).alias("found")))
    own = F.col("own_license").isNotNull()
    return matched.join(nearest, F.col("folder") == F.col("of"), "left").select(
        F.col("path").alias(path_col), "own_license", "score", F.coalesce("own_license", "found.license").alias("license"),
        F.when(~own, F.col("found.root")).alias("inherited_from"))
