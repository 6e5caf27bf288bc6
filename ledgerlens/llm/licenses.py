"""Licence notices in texts, by the Dice coefficient of word bigrams with licence templates.

Lines, paragraphs (between blank lines), the text as a whole and passages are normalised to lower-case words and compared
as sets of word bigrams. A passage is a run of neighbouring sentences, where lines end sentences too, so that notices are
found within a line as well as across lines and paragraphs.

A Dice coefficient of at least t is possible only between sets whose sizes differ by a factor of at most (2 - t) / t, so
templates are joined by the set sizes that they can match. It also takes t / (2 - t) of the template's bigrams. Of any few
bigrams of a template, one more than may be missing, every notice therefore has one; texts without any are left out early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

LEAST_DICE = 0.8

# Licence id and the wording of its notice.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
            "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
            "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
            "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
            "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met: Redistributions of source code must retain the above copyright "
                     "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
                     "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                     "documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met: Redistributions of source code must retain the above copyright "
                     "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
                     "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                     "documentation and/or other materials provided with the distribution. Neither the name of the copyright "
                     "holder nor the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                  "binary, for any purpose, commercial or non-commercial, and by any means."),
]


# What ends paragraphs, lines and sentences, with the marks that stand for it among the words; the code is the strength.
_BREAKS = [("\n[ \t\r]*\n\\s*", "\x03"), ("\n", "\x02"), ("[.!?][\"'”’)\\]]*\\s+", "\x01")]
_MARKS = "\x01\x02\x03"
_TEXT_END = 4


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda one, next_one: F.concat(one, F.lit(" "), next_one))


def bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case and without punctuation; none for null."""
    return F.array_distinct(_pairs(_words(text)))


def template_table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """A table of (license, template) rows."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, text in templates]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _parts(text: Column) -> Column:
    """All lines, the paragraphs if there are several, and the whole text if it has several lines."""
    def numbered(kind: str, texts: Column) -> Column:
        return F.transform(texts, lambda part, number: F.struct(
            F.lit(kind).alias("kind"), (number + 1).alias("number"), part.alias("part")))

    lines, paragraphs = F.split(text, "\n"), F.split(text, "\n[ \t\r]*\n")
    return F.concat(numbered("line", lines),
                    F.when(F.size(paragraphs) > 1, numbered("paragraph", paragraphs)).otherwise(F.array()),
                    F.when(F.size(lines) > 1, numbered("text", F.array(text))).otherwise(F.array()))


def _with(table: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns through a generator; the optimizer would move plain ones into lambdas and compute them per element."""
    return table.select("*", F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items())))))


def _hints(templates: DataFrame, least_dice: float) -> DataFrame:
    """One row: `known_pairs` of all templates, `key_pairs` of which every notice has one, and a notice's `most_words`."""
    pairs = _with(templates, n_words=F.size(_words(F.col("template"))), pairs=bigrams(F.col("template")))
    spare = F.size("pairs") - F.ceil(F.size("pairs") * (least_dice / (2 - least_dice)) - 1e-9)
    longest_first = F.array_sort(F.transform("pairs", lambda pair: F.struct((-F.length(pair)).alias("order"),
                                                                            pair.alias("pair"))))["pair"]
    return pairs.agg(
        F.flatten(F.collect_set("pairs")).alias("known_pairs"),
        F.flatten(F.collect_set(F.slice(longest_first, F.lit(1), (spare + 1).cast("int")))).alias("key_pairs"),
        F.ceil(F.max("n_words") * ((2 - least_dice) / least_dice)).cast("int").alias("most_words"))


def _passages(docs: DataFrame) -> DataFrame:
    """`docs` with `passages`: runs of neighbouring sentences as `kind`, `number` of the first one, `found` and `known`.

    Runs begin and end with sentences that share a bigram with a template; others would only dilute them. Those that are
    lines, paragraphs or the whole text are `known`, as they are compared anyway.
    """
    marked = F.regexp_replace(F.translate(F.lower("_text"), _MARKS, "   "), "^\\s+|\\s+$", "")
    for pattern, mark in _BREAKS:
        marked = F.regexp_replace(marked, pattern, mark)
    marked = F.regexp_replace(F.regexp_replace(marked, f"[^\\p{{L}}\\p{{N}}{_MARKS}]+", " "), f"([{_MARKS}])", " $1 ")
    cut = _with(docs, tokens=F.filter(F.split(marked, " +"), lambda token: token != ""))
    cut = _with(cut, words=F.filter("tokens", lambda token: F.ascii(token) >= _TEXT_END), breaks=F.filter(
        F.transform("tokens", lambda token, at: F.struct(at.alias("at"), F.ascii(token).alias("strength"))),
        lambda token: token["strength"] < _TEXT_END))

    def edge(at: Column) -> Column:
        return F.array(F.struct(at.alias("at"), F.lit(_TEXT_END).alias("strength")))

    cut = _with(cut, pairs=_pairs(F.col("words")), edges=F.concat(
        edge(F.lit(0)), F.transform("breaks", lambda end, before: F.struct((end["at"] - before).alias("at"), end["strength"])),
        edge(F.size("words"))))
    after = F.slice("edges", F.lit(2), F.size("edges") - 1)
    sentences = F.transform(F.arrays_zip(F.slice("edges", F.lit(1), F.size("edges") - 1).alias("start"), after.alias("end")),
                            lambda one, at: F.struct((at + 1).alias("number"), one["start"].alias("start"),
                                                     one["end"].alias("end")))

    def telling(one: Column) -> Column:
        first = F.greatest(one["start"]["at"], F.lit(1))
        return (one["end"]["at"] > one["start"]["at"]) & F.arrays_overlap(
            F.slice("pairs", first, one["end"]["at"] - first + 1), F.col("known_pairs"))

    def run(first: Column, last: Column) -> Column:
        inner = F.slice("edges", first["number"] + 1, last["number"] - first["number"])["strength"]
        return F.struct(
            F.lit("passage").alias("kind"), first["number"].alias("number"),
            F.array_distinct(F.slice("pairs", first["start"]["at"] + 1, last["end"]["at"] - first["start"]["at"] - 1))
            .alias("found"),
            (F.least(first["start"]["strength"], last["end"]["strength"])
             > F.greatest(F.array_max(inner), F.lit(1))).alias("known"))

    cut = _with(cut, sentences=F.filter(sentences, telling))
    runs = F.transform("sentences", lambda first, at: F.transform(
        F.filter(F.slice("sentences", at + 1, F.col("most_words")),
                 lambda last: last["end"]["at"] - first["start"]["at"] <= F.col("most_words")),
        lambda last: run(first, last)))
    return _with(cut, passages=F.flatten(runs))


def license_notices(docs: DataFrame, templates: DataFrame, id: str = "doc_id", text: str = "text",
                    least_dice: float = LEAST_DICE) -> DataFrame:
    """One row per line, paragraph, text or passage that reads like a template: id, `kind`, `number`, `license`, `dice`.

    Of several templates the most similar one counts, then the first licence by name. Of the passages that begin with the
    same sentence the most similar one counts; its number is that of the sentence, and it is left out if it is a line, a
    paragraph or the text. Passages have at most (2 - t) / t times the words of the longest template. Null and empty
    texts, and parts of a single word, have no notice. Rows that repeat an id and a text give their notices once; different
    texts with the same id, or without one, each give theirs.
    """
    factor = (2 - least_dice) / least_dice
    known = templates.select("license", bigrams(F.col("template")).alias("wanted")).withColumn(
        "size", F.explode(F.sequence(F.ceil(F.size("wanted") / factor - 1e-9).cast("int"),
                                     F.floor(F.size("wanted") * factor + 1e-9).cast("int"))))
    likely = (docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
              .join(F.broadcast(_hints(templates, least_dice)),
                    F.arrays_overlap(_pairs(_words(F.col("_text"))), F.col("key_pairs"))))
    parts = F.transform(_parts(F.col("_text")), lambda part: F.struct(
        part["kind"].alias("kind"), part["number"].alias("number"), bigrams(part["part"]).alias("found"),
        F.lit(False).alias("known")))
    parts = _passages(likely).select("_id", F.xxhash64("_text").alias("_version"), F.inline(F.concat(parts, "passages"))).withColumn("size", F.size("found"))
    dice = 2 * F.size(F.array_intersect("found", "wanted")) / (F.col("size") + F.size("wanted"))
    return (parts.join(known, "size").withColumn("dice", dice).where(F.col("dice") >= least_dice)
            .groupBy("_id", "_version", "kind", "number")
            .agg(F.min(F.struct((-F.col("dice")).alias("order"), "license", "known")).alias("best"))
            .where(~F.col("best.known"))
            .select(F.col("_id").alias(id), "kind", "number", "best.license", (-F.col("best.order")).alias("dice")))
