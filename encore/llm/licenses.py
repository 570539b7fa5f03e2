"""Licences of files: sparse TF-IDF similarity to licence texts, then inheritance down the folders.

Three kinds of passages of a file can name its licence: a whole licence file, the
header block, and a single line or sentence. Their words, weighted by TF-IDF, are
compared with whole licence texts, usual headers and one-line notices. Variants
of a licence share most words, so a template also lists words that a passage must
have and words that it may not use more often than the template does. An SPDX tag is taken as it is written. A
file that names no licence takes that of the nearest folder above it that has a
licence file. All steps are built-in column functions and joins.

A passage needs all required words of a template, so it is joined to the templates
on the rarest of them. Equal passages are compared once.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.shared import saved
from encore.session import shuffle_partitions

#: (SPDX identifier, required words, excluded words, text). The first required word should be rare in other texts.
Template = tuple[str, str, str, str]

_CC = {"": "", "-NC": "noncommercial", "-SA": "sharealike", "-ND": "noderivatives",
       "-NC-SA": "noncommercial sharealike", "-NC-ND": "noncommercial noderivatives"}
#: Names of licences, as they stand in titles and one-line notices.
NAMES: list[Template] = [
    ("MIT", "license mit", "attribution", "MIT License"),
    ("ISC", "license isc", "", "ISC License"),
    ("Apache-2.0", "apache 2", "", "Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2", "", "Apache-2.0 license"),
    ("BSD-2-Clause", "bsd 2", "", "BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3", "", "BSD 3-Clause License"),
    ("MPL-2.0", "mozilla 2", "", "Mozilla Public License, version 2.0"),
    ("GPL-2.0", "gnu general 2", "affero lesser library", "GNU General Public License, version 2"),
    ("GPL-3.0", "gnu general 3", "affero lesser library", "GNU General Public License, version 3"),
    ("LGPL-2.0", "gnu library 2", "", "GNU Library General Public License, version 2"),
    ("LGPL-2.1", "gnu lesser 2 1", "", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "gnu lesser 3", "", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "gnu affero 3", "", "GNU Affero General Public License, version 3"),
    *[(f"CC-BY{kind}-4.0", f"{first} 4 {words}", " ".join({*"noncommercial sharealike noderivatives".split()} - {*words.split()}), name)
      for kind, words in _CC.items() for first, name in [
          ("commons attribution", f"Creative Commons Attribution {words} 4.0 International License"),
          ("international attribution", f"Attribution {words} 4.0 International")]],
    *[(f"CC-BY{kind}-4.0", f"cc by 4 {kind.lower().replace('-', ' ')}",
       " ".join({"nc", "sa", "nd"} - {*kind.lower().split("-")}), f"CC BY{kind} 4.0") for kind in _CC],
]
PHRASES = ["{}", "Licensed under the {}", "Released under the {}", "Distributed under the {}", "This work is licensed under a {}"]

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} General Public "
        "License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version")
_GNU_REST = (". This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
             "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public License for more details. "
             "You should have received a copy of the GNU {0} General Public License along with this program. "
             "If not, see <https://www.gnu.org/licenses/>.")
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License')
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
#: Usual headers of source files, and their first sentences.
HEADERS: list[Template] = [
    *[(license, needs, lacks, text.format(word, version))
      for license, needs, lacks, word, version in [
          ("GPL-2.0", "gnu general 2", "affero lesser", "", "2"), ("GPL-3.0", "gnu general 3", "affero lesser", "", "3"),
          ("LGPL-2.1", "gnu lesser 2 1", "", "Lesser", "2.1"), ("LGPL-3.0", "gnu lesser 3", "", "Lesser", "3"),
          ("AGPL-3.0", "gnu affero 3", "", "Affero", "3")]
      for text in (_GNU, _GNU + _GNU_REST)],
    ("GPL-2.0", "gnu general 2", "affero lesser", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "gnu general 3", "affero lesser", "GNU General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "gnu affero 3", "", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "apache 2", "", _APACHE),
    ("Apache-2.0", "apache 2", "", _APACHE + ". You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
     "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
     "governing permissions and limitations under the License."),
    ("MPL-2.0", "mozilla 2", "", _MPL),
    ("MPL-2.0", "mozilla 2", "", _MPL + ". If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "bsd style", "", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "redistribution source binary", "", "Redistribution and use in source and binary forms"),
    ("BSD-3-Clause", "redistribution source binary", "", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MIT", "permission granted charge", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "permission copy distribute", "", "Permission to use, copy, modify, and/or distribute this software"),
]
#: Required and excluded words of the whole texts in the folder ``license_texts``.
TEXTS = {
    "Apache-2.0": ("apache 2", ""), "BSD-2-Clause": ("redistribution binary", "endorse advertising"),
    "BSD-3-Clause": ("redistribution endorse", "advertising"), "GPL-2.0": ("gnu general 2", "affero"),
    "GPL-3.0": ("gnu general 3", "affero lesser"), "ISC": ("permission provided", ""), "LGPL-2.1": ("gnu lesser 2 1", ""),
    "LGPL-3.0": ("gnu lesser 3", ""), "MIT": ("permission charge", "advertising"), "MPL-2.0": ("mozilla 2", ""),
}
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[a-z0-9.+()-]+)*)"


def templates() -> list[Template]:
    """All passages that name a licence: names in usual phrases, headers, whole texts and their first paragraphs."""
    whole = [(license, *words, (Path(__file__).parent / "license_texts" / f"{license}.txt").read_text())
             for license, words in TEXTS.items()]
    grants = [(license, needs, lacks, text.split("\n\n")[0]) for license, needs, lacks, text in whole if license in ("ISC", "MIT")]
    return [(license, needs, lacks, phrase.format(name)) for license, needs, lacks, name in NAMES for phrase in PHRASES] + HEADERS + grants + whole


def plain(text: Column) -> Column:
    """A text in lower case, with one spelling for words that are written in several ways."""
    for pattern, word in [("licence", "license"), ("non-commercial", "noncommercial"), ("share-? ?alike", "sharealike"),
                          ("no-?deriv(ative)?s", "noderivatives")]:
        text = F.regexp_replace(F.lower(text) if word == "license" else text, pattern, word)
    return text


def terms(text: Column) -> Column:
    return F.array_remove(F.split(text, "[^a-z0-9]+"), "")


def header(text: Column) -> Column:
    """The comment that a text begins with, or else its first paragraph."""
    rows = F.split(text, "\n")
    code = F.array_position(F.transform(rows, lambda row: ~row.rlike(r"^\s*(#|//|--|;|%|$)")), True)
    leading = F.array_join(F.slice(rows, 1, F.when(code == 0, F.size(rows)).otherwise(code - 1).cast("int")), "\n")
    block = F.regexp_extract(text, r'(?s)\A(?:#![^\n]*\n)?\s*(?:/\*.*?\*/|<!--.*?-->|""".*?""")', 0)
    return (F.when(block != "", block).when(leading.rlike("[a-z]"), leading)
            .otherwise(F.split(F.ltrim(text), r"\n\s*\n", 2)[0]))


def _weights(passages: DataFrame, frequency: DataFrame, most: Column) -> DataFrame:
    """(id, term, weight): TF-IDF vectors of length one. Words that no template has weigh most."""
    counted = passages.select("id", F.explode("terms").alias("term")).groupBy("id", "term").count()
    raw = counted.join(frequency, "term", "left").withColumn("weight", (1 + F.log("count")) * F.coalesce("idf", most))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("id")))
    return raw.select("id", "term", (F.col("weight") / norm).alias("weight"))


def passage_licenses(passages: DataFrame, known: list[Template], least: float = 0.75) -> DataFrame:
    """(id, license, similarity) for those distinct ``passages`` (id, passage) that are at least ``least`` similar to a template."""
    spark = passages.sparkSession
    rules = (spark.createDataFrame([(i, *t) for i, t in enumerate(known)], "id long, license string, needs string, lacks string, passage string")
             .withColumns({"terms": terms(plain(F.col("passage"))), "needs": terms(F.col("needs")), "lacks": terms(F.col("lacks"))}))
    most = F.log(F.lit(1.0 + len(known))) + 1
    idf = (rules.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term")
           .agg((F.log((1.0 + len(known)) / (1 + F.count(F.lit(1)))) + 1).alias("idf")))
    # The templates are constants, so their vectors are small enough to send to every task.
    vectors = saved(_weights(rules, idf, most).select(F.col("id").alias("template"), "term", F.col("weight").alias("other")), "templates")
    uses = lambda words: F.size(F.filter(words, lambda word: F.array_contains("lacks", word)))
    tests = rules.select(F.col("id").alias("template"), "license", "needs", "lacks", uses("terms").alias("most_uses"), F.col("needs")[0].alias("rare"))
    rare = F.array(*[F.lit(word) for word in sorted({needs.split()[0] for _, needs, _, _ in known})])
    split = (passages.repartition(shuffle_partitions(spark), "id").select("id", terms(F.col("passage")).alias("terms")))
    fitting = saved(split.withColumn("rare", F.explode(F.array_intersect("terms", rare))).join(F.broadcast(tests), "rare")
                    .where(F.size(F.array_except("needs", "terms")) == 0).where(uses("terms") <= F.col("most_uses"))
                    .select("id", "template", "license"), "fitting")
    return (_weights(split.join(fitting.select("id").distinct(), "id", "left_semi"), F.broadcast(idf), most)
            .join(F.broadcast(vectors), "term")
            .groupBy("id", "template").agg(F.round(F.sum(F.col("weight") * F.col("other")), 9).alias("similarity"))
            .where(F.col("similarity") >= least).join(fitting, ["id", "template"])
            .groupBy("id").agg(F.max(F.struct("similarity", "license")).alias("best"))
            .select("id", "best.license", "best.similarity"))


def file_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text", keep: list[str] | None = None,
                  known: list[Template] | None = None, least: float = 0.75) -> DataFrame:
    """One row per file: its path, ``keep`` columns, ``license``, ``similarity`` and ``found_in``.

    ``found_in`` is 'file' for a notice of its own, 'folder' for the licence file
    of the nearest folder at or above it, and NULL if there is neither. Licence files are
    named LICENSE, LICENCE, COPYING or UNLICENSE. NULL and empty texts have no
    notice, a NULL path has no folder, and repeated rows are judged alike. An SPDX
    tag goes before a whole licence text, that before a header, and that before a
    line. If several fit equally well, the last by name is taken.
    """
    known = known or templates()
    pattern = "(?<![a-z0-9])(" + "|".join(sorted({needs.split()[0] for _, needs, _, _ in known})) + ")(?![a-z0-9])"
    path, text = F.col("path"), F.col("plain")
    steps = F.split(path, "/")
    of_kind = lambda kind, passage: F.struct(F.lit(kind).alias("kind"), passage.alias("passage"))
    pieces = F.array_distinct(F.split(text, r"\n|(?<!\bv)[.!?]\s+"))
    found = F.concat(F.transform(pieces, lambda piece: of_kind(0, piece)), F.array(of_kind(1, header(text))),
                     F.when(F.col("names_license"), F.array(of_kind(2, text))).otherwise(F.array().cast("array<struct<kind:int,passage:string>>")))
    rows = saved(files.select(
        F.monotonically_increasing_id().alias("row"), F.col(path_column).alias("path"), *(keep or []),
        plain(F.col(text_column)).alias("plain"), F.regexp_extract(F.col(text_column), SPDX, 1).alias("spdx")
    ).withColumns({"folder": F.array_join(F.slice(steps, 1, F.size(steps) - 1), "/"),
                   "names_license": F.coalesce(F.element_at(steps, -1).rlike(LICENSE_FILE), F.lit(False))})
        .withColumn("passages", F.when(text.rlike(pattern), F.filter(found, lambda x: x["passage"].rlike(pattern)))).drop("plain"), "files")

    passages = rows.select("row", F.explode("passages").alias("at")).select("row", "at.*").withColumn("id", F.xxhash64("passage"))
    scored = saved(passage_licenses(saved(passages.select("id", "passage").distinct(), "passages"), known, least), "notices")
    tagged = rows.where("spdx <> ''").select("row", F.lit(3).alias("kind"), F.lit(1.0).alias("similarity"), F.col("spdx").alias("license"))
    own = (passages.join(scored, "id").select("row", "kind", "similarity", "license").union(tagged)
           .groupBy("row").agg(F.max(F.struct("kind", "similarity", "license")).alias("best"))
           .select("row", F.struct("best.similarity", "best.license").alias("own")))
    judged = saved(rows.join(own, "row", "left").drop("passages", "spdx"), "judged")

    licensed = (judged.where("names_license AND own IS NOT NULL").groupBy(F.col("folder").alias("above"))
                .agg(F.max("own").alias("given")))
    folders = judged.where("path IS NOT NULL").select("folder").distinct()
    parts = F.split("folder", "/")
    nearest = (folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("up"))
        .select("folder", "up.*").join(licensed, "above")
        .groupBy("folder").agg(F.max_by("given", "depth").alias("inherited")))
    found = judged.join(saved(nearest, "inherited"), "folder", "left").withColumn("license", F.coalesce("own", "inherited"))
    return found.select(
        "path", *(keep or []), "license.license", F.col("license.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), "file").when(F.col("inherited").isNotNull(), "folder").alias("found_in"))
