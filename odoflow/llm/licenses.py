"""Finds licence notices by comparing normalised text with templates.

The measure is Dice's coefficient over different word bigrams: twice the shared
bigrams, divided by those of both. Only texts of similar length are compared,
so most templates are ruled out by length alone. Every line,
sentence, paragraph and block of comments and the whole text are compared with
complete licence texts, standard file headers and short notices.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, functions as F

# Common licence notices, as usually placed in files and pages. The complete texts are in the folder license_texts.
TEMPLATES = {
    "MIT": ("Released under the MIT License.",
            "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
            " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
            " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
            " conditions: The above copyright notice and this permission notice shall be included in all copies or"
            " substantial portions of the Software."),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"
                   " http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-3.0": ("Licensed under the GNU General Public License, version 3.",
                "This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
                " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
                " option) any later version."),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met:"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
                " was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",),
}
# Names that short notices give the licences.
NAMES = {"MIT": "MIT License", "Apache-2.0": "Apache License, Version 2.0", "GPL-2.0": "GNU General Public License, version 2",
         "GPL-3.0": "GNU General Public License, version 3", "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
         "LGPL-3.0": "GNU Lesser General Public License, version 3", "AGPL-3.0": "GNU Affero General Public License, version 3",
         "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License",
         "MPL-2.0": "Mozilla Public License, version 2.0"}
SHORT = ("Licensed under the {}.", "Released under the {}.", "This project is licensed under the {}.")
# The standard file headers of the GNU licences differ in these words.
GNU = {"GPL-2.0": ("program", "", "2"), "GPL-3.0": ("program", "", "3"), "AGPL-3.0": ("program", "Affero ", "3"),
       "LGPL-2.1": ("library", "Lesser ", "2.1"), "LGPL-3.0": ("library", "Lesser ", "3")}
GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as"
    " published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.",
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details. You should have"
    " received a copy of the GNU {1}General Public License along with this {0}. If not, see <https://www.gnu.org/licenses/>.")
APACHE_HEADER = (
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\""
    " BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language"
    " governing permissions and limitations under the License.")
COMMENT = r"[\x20\t]*(?://+|/\*+|\*+/?|#+|;+|--+|%+|<!--)"


def _templates() -> list[tuple[str, str]]:
    """(licence, text) of everything that documents are compared with."""
    found = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    found += [(name, short.format(full)) for name, full in NAMES.items() for short in SHORT]
    for name, words in GNU.items():
        found += [(name, GNU_HEADER[0].format(*words)), (name, "".join(GNU_HEADER).format(*words))]
    found.append(("Apache-2.0", TEMPLATES["Apache-2.0"][1] + APACHE_HEADER))
    for file in resources.files("odoflow.llm").joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            text = file.read_text(encoding="utf-8")
            # Short licences often stand without their disclaimer, or with it as a paragraph of its own.
            found += [(file.name[:-4], text), (file.name[:-4], re.split(r"\n\nTH(?:E|IS) SOFTWARE IS", text)[0])]
    return sorted(set(found))


def normalized(text: Column) -> Column:
    """Lower case, without copyright lines, every run of other signs than letters and digits as one space."""
    without_owner = F.regexp_replace(text, r"(?im)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*$", " ")
    return F.trim(F.regexp_replace(F.lower(without_owner), r"[^\p{L}\p{N}]+", " "))


def _bigrams(words: Column) -> Column:
    """A hash for each different pair of neighbours."""
    first = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.transform(first, lambda word, i: F.xxhash64(word, F.get(words, i + 1))))


def _length_class(n: Column) -> Column:
    return F.floor(F.log2(n) * 2).cast("int")


def _template_table(spark) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, text in _templates()])
    return (spark.range(1).select(F.inline(rows)).withColumn("words", F.split(normalized(F.col("template")), " "))
            .select("license", _bigrams(F.col("words")).alias("bigrams")).withColumn("size", F.size("bigrams")))


def _without_signs(text: Column) -> Column:
    return F.regexp_replace(text, f"(?m)^{COMMENT}", "")


def _parts(text: Column, bare: Column) -> Column:
    """Every line, sentence, paragraph and block of comment lines of a text, and all of it; ``bare`` has no comment signs."""
    blocks = F.when(bare != text, F.transform(F.split(text, f"(?m)^(?!{COMMENT})[^\\n]*(?:\\n|$)"), _without_signs))
    return F.array_distinct(F.concat(
        F.split(bare, "\n"), F.split(bare, r"(?<=[.!?])\s+(?=\p{Lu})"), F.split(bare, r"\n[\x20\t\r]*\n"),
        F.coalesce(blocks, F.array().cast("array<string>")), F.array(bare)))


def scan_licenses(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``license``, ``dice`` and ``notice`` for every licence found in ``docs(doc_id, text)``.

    A licence is found in a document when a line, a sentence, a paragraph (up to
    a blank line), a block of comment lines or the whole text has a Dice
    coefficient of at least ``percent`` / 100 with one of its templates, no other
    licence is closer to that part, and the part does not lie within a longer
    notice of another licence. ``notice`` is the best such part without comment
    signs, ties to the one first in order. Null and blank texts hold no licence. Rows that
    repeat a ``doc_id`` give one row per licence together. Other columns are
    ignored.
    """
    templates = _template_table(docs.sparkSession).withColumns({
        "least": F.ceil(F.col("size") * percent / (200 - percent)), "most": F.floor(F.col("size") * (200 - percent) / percent)})
    # A template is compared with texts of these classes of length only.
    classes = (templates.withColumn("class", F.explode(F.sequence(_length_class(F.col("least")), _length_class(F.col("most")))))
               .groupBy("class").agg(F.collect_list(F.struct("license", "bigrams", "least", "most")).alias("templates")))
    # Bigrams are formed before the parts become rows, so that no filter on their number forms them again.
    words = F.transform(_parts(F.col("text"), F.col("bare")), lambda part: F.struct(
        part.alias("notice"), F.split(normalized(part), " ").alias("words")))
    parts = F.transform(words, lambda part: F.struct(part["notice"].alias("notice"), _bigrams(part["words"]).alias("own")))
    rows = (docs.select("doc_id", "text", _without_signs(F.col("text")).alias("bare"))
            .select("doc_id", F.posexplode(parts).alias("at", "part")).select("doc_id", "at", "part.*"))
    matches = (rows.withColumn("n", F.size("own")).where("n > 0").withColumn("class", _length_class(F.col("n")))
               .join(F.broadcast(classes), "class")
               .withColumn("near", F.filter("templates", lambda t: F.col("n").between(t["least"], t["most"]))).where(F.size("near") > 0)
               .select("doc_id", "at", "notice", "n", "own", F.explode("near").alias("template"))
               .withColumn("dice", 2 * F.size(F.array_intersect("own", "template.bigrams")) / (F.size("own") + F.size("template.bigrams")))
               .where(F.col("dice") * 100 >= percent))
    closest = (matches.groupBy("doc_id", "notice").agg(F.min(F.struct(-F.col("dice"), "template.license", "at")).alias("best"))
               .select("doc_id", "notice", F.col("best.col1").alias("far"), "best.license", "best.at"))
    within = lambda part, other: ((other["license"] != part["license"]) & (F.length(other["notice"]) > F.length(part["notice"]))
                                  & F.contains(other["notice"], part["notice"]))
    apart = (closest.groupBy("doc_id").agg(F.collect_list(F.struct("far", "at", "notice", "license")).alias("all"))
             .select("doc_id", F.inline(F.filter("all", lambda part: ~F.exists("all", lambda other: within(part, other))))))
    return (apart.groupBy("doc_id", "license").agg(F.min(F.struct("far", "at", "notice")).alias("best"))
            .select("doc_id", "license", (-F.col("best.far")).alias("dice"), "best.notice"))
