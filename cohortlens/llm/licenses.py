"""Licence detection by TF-IDF similarity, inherited from the nearest licence file above.

Whole licence files, and the comments that source files begin with, are compared
with whole licence texts; single sentences and lines with customary notices.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import settled

#: Customary notices by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the Apache License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it under the terms of the GNU General Public License version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("proprietary", "Copyright. All rights reserved"),
)
#: How source files under a GNU licence customarily begin.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
    "the GNU {0} General Public License for more details. You should have received a copy of the GNU {0} General Public License along with this program."
)
_GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("AGPL-3.0", "Affero", "3"), ("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3"))
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a '
    "copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed "
    'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
    "the specific language governing permissions and limitations under the License."
)
#: Section 13 of the AGPL, by which it differs from the GPL besides its name.
_AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with
it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by
providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of
software.
"""
#: Short lines that name the owner, which differ between copies of a licence.
_OWNER = r"(?im)^.{0,20}copyright\s+(?:\(c\)|©|\d).{0,120}$|all rights reserved"
#: Similarity that a whole licence file or header needs.
WHOLE_SIMILARITY = 0.85
#: The licence of a licence file whose text is like none.
UNKNOWN = "unknown"
_LICENCE_FILE = r"(?i)^(?:un)?(?:licen[sc]e|copying)(?:[.-].*)?$"
#: Common words, which say nothing about a licence.
_COMMON = "a an and any are as by copy except for in is it may not of or that the this to under use with without you".split()
_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"


def _weights(notices: tuple[tuple[str, str], ...]) -> tuple[list[tuple[int, str, str, float]], dict[str, float], float]:
    """(notice, licence, term, weight) with unit length per notice, each term's idf, and the idf of any other term."""
    counts = [Counter(x for x in re.findall(_TERM, text.lower()) if x not in _COMMON) for _, text in notices]
    spread = Counter(term for count in counts for term in count)
    idf = {term: log((1 + len(notices)) / (1 + n)) + 1 for term, n in spread.items()}
    rows = []
    for k, ((licence, _), count) in enumerate(zip(notices, counts, strict=True)):
        length = sqrt(sum((n * idf[term]) ** 2 for term, n in count.items()))
        rows += [(k, licence, term, n * idf[term] / length) for term, n in count.items()]
    return rows, idf, log(1 + len(notices)) + 1


def _anchors(rows: list[tuple[int, str, str, float]], similarity: float) -> list[str]:
    """Terms of which a text must have one to be so similar to any notice.

    Without them, what is left of each notice is shorter than similarity, and
    by the Cauchy-Schwarz inequality so is its cosine with any text. Long terms
    come first, as short ones are mostly common words.
    """
    anchors: set[str] = set()
    for k in sorted({row[0] for row in rows}):
        own = sorted(((len(term) > 4, w, term) for n, _, term, w in rows if n == k), reverse=True)
        while sum(w * w for _, w, term in own if term not in anchors) >= similarity**2:
            anchors.add(next(term for _, _, term in own if term not in anchors))
    return sorted(anchors)


def licence_texts() -> tuple[tuple[str, str], ...]:
    """(licence, text) of whole licences and customary headers."""
    texts = {x.stem: x.read_text(encoding="utf-8") for x in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    before, _, after = texts["GPL-3.0"].partition("  13. Use with the GNU Affero")
    after = after[after.index("  14. "):]
    affero = [re.sub(r"(GNU )(General)", r"\1Affero \2", x, flags=re.IGNORECASE) for x in (before, after)]
    texts["AGPL-3.0"] = _AFFERO_SECTION.join(affero)
    return (*texts.items(), *((licence, _GNU_HEADER.format(kind, version)) for licence, kind, version in _GNU), ("Apache-2.0", _APACHE_HEADER))


def _similar(statements: DataFrame, texts: tuple[tuple[str, str], ...], similarity: float) -> DataFrame:
    """(path, licence, score) of files with a statement similar to a text; the most similar counts. statements: path, at and statement."""
    rows, idf, other = _weights(texts)
    spark = statements.sparkSession
    weights = F.broadcast(spark.createDataFrame(rows, "notice int, licence string, term string, weight double"))
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    terms = F.regexp_extract_all(F.lower("statement"), F.lit(_TERM), F.lit(0))
    values = settled(
        statements.select("path", "at", F.explode(terms).alias("term")).where(~F.col("term").isin(_COMMON))
        .groupBy("path", "at", "term").agg(F.count("*").alias("n")).join(known, "term", "left")
        .select("path", "at", "term", (F.col("n") * F.coalesce("idf", F.lit(other))).alias("value"))
    )
    lengths = values.groupBy("path", "at").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    return (
        values.join(weights, "term").groupBy("path", "at", "notice", "licence").agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
        .join(lengths, ["path", "at"]).withColumn("score", F.col("dot") / F.col("length")).where(F.col("score") >= similarity)
        .groupBy("path").agg(F.max(F.struct("score", "licence")).alias("best")).select("path", "best.licence", "best.score")
    )


def _name() -> Column:
    return F.regexp_extract("path", "([^/]*)$", 1)


def _header() -> Column:
    """The comment that a text begins with: a block, or lines that begin with a comment mark."""
    block = F.regexp_extract("text", r"""(?s)^\s*(?:/\*|<!--|\"{3}|'{3})(.*?)(?:\*/|-->|\"{3}|'{3})""", 1)
    lines = F.get(F.split("text", r"(?m)^[ \t]*(?=[^\s#/*;%-])", 2), 0)
    return F.when(block != "", block).otherwise(lines)


def own_licences(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, similarity: float = 0.7) -> DataFrame:
    """(path, licence, score) of files that are or begin with a licence text, or else have a sentence or line similar to a notice."""
    rows, _, _ = _weights(notices)
    anchor = "|".join(term.replace(".", r"\.") for term in _anchors(rows, similarity))
    hint = rf"(?i)(?<![a-z0-9])(?:{anchor})(?![a-z0-9])"
    files = files.where("path is not null")
    lines = (
        files.where(F.col("text").rlike(hint))
        .select("path", F.posexplode(F.split("text", r"\n+|(?<=[.!?;])\s+")).alias("at", "statement")).where(F.col("statement").rlike(hint))
    )
    # Each of the whole texts has one of these words.
    grants = r"(?i)licen[sc]e|permission|redistribution|public domain"
    whole = (
        files.where(F.col("text").rlike(grants))
        .select("path", F.lit(0).alias("at"), F.when(_name().rlike(_LICENCE_FILE), F.col("text")).otherwise(_header()).alias("statement"))
        .where(F.col("statement").rlike(grants)).withColumn("statement", F.regexp_replace("statement", _OWNER, ""))
    )
    found = _similar(lines, notices, similarity).withColumn("whole", F.lit(False)).unionByName(
        _similar(whole, licence_texts(), WHOLE_SIMILARITY).withColumn("whole", F.lit(True))
    )
    return found.groupBy("path").agg(F.max(F.struct("whole", "score", "licence")).alias("best")).select("path", "best.licence", "best.score")


def scan_licences(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, similarity: float = 0.7) -> DataFrame:
    """files without text, with licence, score and inherited_from, in place of any columns that had these names.

    files: path, with / between folders, and text. A file without a licence of
    its own takes that of the licence file in the nearest folder above it;
    inherited_from is that folder, and "" the top. Licence files are named
    LICENSE, LICENCE, COPYING or UNLICENSE, with any ending. One whose text is
    not recognised has the licence "unknown", and so has what lies below it. If
    a folder has several, the first by name that is recognised counts. Other
    null and empty texts have no licence of their own, and files without a path
    no licence at all. Rows that repeat a path are taken together.
    """
    named = files.where(F.col("path").isNotNull() & _name().rlike(_LICENCE_FILE)).select("path").distinct()
    own = settled(
        own_licences(files, notices, similarity).join(named, "path", "full")
        .select("path", F.coalesce("licence", F.lit(UNKNOWN)).alias("licence"), F.coalesce("score", F.lit(0.0)).alias("score"))
    )
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    granted = (
        own.where(_name().rlike(_LICENCE_FILE))
        .groupBy(folder.alias("folder")).agg(F.min(F.struct(F.col("licence") == UNKNOWN, _name(), "licence", "score")).alias("of"))
        .select("folder", F.col("of.licence").alias("above"), F.col("of.score").alias("above_score"))
    )
    parts = F.split("below", "/")
    above = (
        files.where("path is not null").select(folder.alias("below")).distinct()
        .select("below", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("folder"))
        .join(granted, "folder").groupBy("below")
        .agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "above", "above_score")).alias("near")).select("below", "near.*").drop("depth")
    )
    rest = [c for c in files.columns if c not in ("text", "licence", "score", "inherited_from")]
    inherits = F.col("_licence").isNull()
    return (
        files.select(F.struct(*rest).alias("file"), "path", folder.alias("below")).join(own.toDF("path", "_licence", "_score"), "path", "left").join(above, "below", "left")
        .select(
            "file.*", F.coalesce("_licence", "above").alias("licence"), F.coalesce("_score", "above_score").alias("score"),
            F.when(inherits, F.col("folder")).alias("inherited_from"),
        )
    )
