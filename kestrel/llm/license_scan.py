"""Find the licence of every file of a source tree, from its own notice or from the nearest folder above.

All work is done by built-in column functions.  A file's notices are the
lines, paragraphs and comment blocks that speak of licences, and the whole
text of a licence file.  Their words are weighted by how rare they are among
all notices, and compared by cosine with templates: short notices in common
use, and the whole texts in the folder ``licenses``.  Files without a notice of their own take the licence
file of the nearest folder on their path.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.iterate import cut_lineage
from kestrel.operators.joins import join_small
from kestrel.session import checkpoint_root

GNU_STATEMENT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public License "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
)
GNU_WARRANTY = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} General Public License for more details. "
    "You should have received a copy of the GNU {name} General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."
)
GNU_LICENSES = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3"), ("AGPL-3.0", "Affero", "3")]
# SPDX identifiers with notices that are in common use; a licence may have several.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("Apache-2.0", (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License."
    )),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    )),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
# Parts of the words that licence notices use, without first letters that may be upper or lower case.
MARKERS = ["icense", "icence", "LICEN", "opyright", "COPYRIGHT", "SPDX-", "edistribution", "ublic domain", "ermission is hereby"]
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
COMMENT_LINE = r"^\s*(#|//|/\*|\*|--|;|%|<!--|\.\.)"
LEAST_COSINE = 0.7


def license_templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text): the notices above, the GNU headers, and the whole texts, whose files are named by identifier."""
    gnu = [(i, text.format(name=name, version=v)) for i, name, v in GNU_LICENSES for text in (GNU_STATEMENT, GNU_STATEMENT + GNU_WARRANTY)]
    files = sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name)
    return NOTICES + gnu + [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


def _speaks_of_licences(text: Column) -> Column:
    return reduce(or_, [text.contains(marker) for marker in MARKERS])


def _notices(path: Column, text: Column) -> Column:
    """The parts of a text that may be a notice; a comment block ends at the first line that is no comment."""
    lines = F.split(text, "\n")
    comments = F.transform(lines, lambda line: F.when(line.rlike(COMMENT_LINE), line).otherwise(""))
    blocks = [F.split(F.array_join(part, "\n"), r"\n\s*\n") for part in (lines, comments)]
    parts = F.when(_speaks_of_licences(text), F.filter(F.concat(lines, *blocks), _speaks_of_licences))
    whole = F.when(path.rlike(LICENSE_FILE), F.array(text))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.coalesce(whole, none), F.coalesce(parts, none)))


def _words(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), 0)


def _folders(path: Column) -> Column:
    """All folders above a path, the root ("") first."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(path, license, similarity, found_in) for each path: SPDX identifier, cosine, and the file that states it.

    Files for which nothing is found have nulls.  Equal similarities go to the
    alphabetically first licence, and so do several licence files of one
    folder.  Null texts count as empty; rows without a path are left out;
    repeated paths count as one file, with the notices of all their texts.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    rows = files.filter(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    notices = rows.select("path", F.explode(_notices(F.col("path"), F.col("text"))).alias("text")).filter("text != ''").distinct()

    known = license_templates()
    templates = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(text).alias("text")) for i, (_, text) in enumerate(known)
    ])))
    # A word that a text repeats counts more, but not in proportion, or "the" and "of" would decide about long texts.
    times = (1 + F.log(F.count("*"))).alias("n")
    in_templates = cut_lineage(templates.select("template", F.explode(_words(F.col("text"))).alias("word")).groupBy("template", "word").agg(times))
    # Only words that templates use say something about a licence, so other words of a notice don't count.
    vocabulary = F.broadcast(in_templates.select("word").distinct())
    counted = cut_lineage(
        notices.select("path", F.xxhash64("text").alias("notice"), F.explode(_words(F.col("text"))).alias("word")).join(vocabulary, "word", "left_semi")
        .groupBy("path", "notice", "word").agg(times)
    )
    n_notices = counted.agg(F.count_distinct("path", "notice")).first()[0]
    notices_with = counted.groupBy("word").agg(F.count("*").alias("notices"))
    weighted = in_templates.join(notices_with, "word", "left").withColumn(
        "rarity", 1 + F.log((1 + F.lit(n_notices)) / (1 + F.coalesce("notices", F.lit(0))))
    )
    length = F.sqrt(F.sum((F.col("n") * F.col("rarity")) ** 2).over(Window.partitionBy("template")))
    # One row for each word of the vocabulary, with its weight in every template.
    numbers = [str(i) for i in range(len(known))]
    by_word = weighted.withColumn("weight", F.col("n") * F.col("rarity") / length).groupBy("word", "rarity").pivot(
        "template", list(range(len(known)))
    ).agg(F.sum("weight"))

    tf = counted.join(F.broadcast(by_word), "word").withColumn("tf", F.col("n") * F.col("rarity"))
    products = tf.groupBy("path", "notice").agg(F.sqrt(F.sum(F.col("tf") ** 2)).alias("norm"), *[F.sum(F.col("tf") * F.col(i)).alias(i) for i in numbers])
    best = F.array_min(F.array(*[
        F.struct((-F.round(F.coalesce(i, F.lit(0.0)) / F.col("norm"), 9)).alias("distance"), F.lit(name).alias("license"))
        for i, (name, _) in zip(numbers, known)
    ]))
    own = cut_lineage(
        products.groupBy("path").agg(F.min(best).alias("best"))
        .select("path", F.col("best.license").alias("license"), (-F.col("best.distance")).alias("similarity")).filter(F.col("similarity") >= least_cosine)
    )

    of_folder = own.filter(F.col("path").rlike(LICENSE_FILE)).select(
        F.element_at(_folders(F.col("path")), -1).alias("folder"), F.struct("license", F.col("path").alias("found_in"), "similarity").alias("stated")
    ).groupBy("folder").agg(F.min("stated").alias("stated"))
    above = rows.select("path").distinct().join(own, "path", "left_anti").select("path", F.posexplode(_folders(F.col("path"))).alias("depth", "folder"))
    nearest = F.max(F.when(F.col("stated").isNotNull(), F.struct("depth", "stated"))).alias("nearest")
    inherited = join_small(above, of_folder, "folder", "left").groupBy("path").agg(nearest)
    return own.select("path", "license", "similarity", F.col("path").alias("found_in")).unionByName(
        inherited.select("path", "nearest.stated.license", "nearest.stated.similarity", "nearest.stated.found_in")
    ).withColumnRenamed("path", path_col)
