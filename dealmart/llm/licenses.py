"""Licences of files: texts and notices compared with templates, then inherited along directories.

A licence file is compared as a whole with the full texts in ``license_texts``, as TF-IDF
vectors with document frequencies over those texts, and gets the nearest one if the cosine
reaches ``least_whole``. Licences that share most of their words are told apart by their
titles. Any other file, and a licence file that is no full text, goes by its notice.

A file's notice is made of its lines that speak of a licence or copyright, wherever they
stand. Notices and templates become sparse TF-IDF vectors, with document frequencies over
all notices found, and a notice gets the template with the highest cosine if that reaches
``least``. A file without a notice of its own takes the licence of the nearest directory
above it, or beside it, that has a licence file (LICENSE, LICENCE, COPYING or NOTICE, with
any extension); ``origin`` tells which of the two applied.

Null and empty texts have no notice. Equal cosines go to the template that sorts first;
of several licence files in one directory the one whose path sorts first counts. ``path``
must be unique and not null. Files that nothing covers keep a null licence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.session import cut_lineage

# By SPDX identifier: the full text to compare with, and the title that the file must hold.
# Some licences differ from another one's text in a few clauses and the title only.
CC = "creative commons attribution{} 4.0 international public license"
FULL_TEXTS = {
    "AGPL-3.0": ("GPL-3.0", "gnu affero general public license version 3"),
    "Apache-2.0": ("Apache-2.0", "apache license version 2.0"),
    "BSD-2-Clause": ("BSD-2-Clause", ""),
    "BSD-3-Clause": ("BSD-3-Clause", ""),
    "CC-BY-4.0": ("CC-BY-SA-4.0", CC.format("")),
    "CC-BY-NC-4.0": ("CC-BY-SA-4.0", CC.format("-noncommercial")),
    "CC-BY-NC-ND-4.0": ("CC-BY-SA-4.0", CC.format("-noncommercial-noderivatives")),
    "CC-BY-NC-SA-4.0": ("CC-BY-SA-4.0", CC.format("-noncommercial-sharealike")),
    "CC-BY-ND-4.0": ("CC-BY-SA-4.0", CC.format("-noderivatives")),
    "CC-BY-SA-4.0": ("CC-BY-SA-4.0", CC.format("-sharealike")),
    "CC0-1.0": ("CC0-1.0", "cc0 1.0 universal"),
    "GPL-2.0": ("GPL-2.0", "gnu general public license version 2"),
    "GPL-3.0": ("GPL-3.0", "gnu general public license version 3"),
    "ISC": ("ISC", ""),
    "LGPL-2.1": ("LGPL-2.1", "gnu lesser general public license version 2.1"),
    "LGPL-3.0": ("LGPL-3.0", "gnu lesser general public license version 3"),
    "MIT": ("MIT", ""),
    "MPL-2.0": ("MPL-2.0", "mozilla public license version 2.0"),
}

GNU_HEADER = """it under the terms of the GNU {0}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
GNU {0}General Public License for more details.
You should have received a copy of the GNU {0}General Public License
along with this program. If not, see <https://www.gnu.org/licenses/>."""

# Usual wordings of notices by SPDX identifier: short ones, and the standard file headers.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
See the License for the specific language governing permissions and
limitations under the License.""",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", GNU_HEADER.format("")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", GNU_HEADER.format("Lesser ")],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person",
        """Copyright (c)
Permission is hereby granted, free of charge, to any person obtaining a copy
The above copyright notice and this permission notice shall be included in all
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER""",
    ],
    "MPL-2.0": [
        "Subject to the terms of the Mozilla Public License, v. 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this""",
    ],
}
NOTICE = r"(?i)licen[sc]e|copyright|permission is hereby granted|redistribution and use"
HOLDER = re.compile(r"^\W*(?:copyright\b.*(?:\d{4}|\(c\)|©)|\(c\)|©).*$", re.I | re.M)
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[^/]*)?$"


def terms(text: Column) -> Column:
    """Lower-case words, version numbers and hyphenated names of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"), F.lit(1))


def weights(counts: Counter, frequency: Counter, total: int) -> dict[str, float]:
    """The TF-IDF vector of a text, of length 1."""
    w = {t: (1 + math.log(n)) * (1 + math.log((1 + total) / (1 + frequency[t]))) for t, n in counts.items()}
    length = math.sqrt(sum(x * x for x in w.values()))
    return {t: x / length for t, x in w.items()}


@cache
def full_text_matcher() -> Callable[[str], tuple[str | None, float]]:
    """A function that gives the licence whose full text is nearest to a text, and the cosine."""
    # Without the lines that name the copyright holders.
    words = lambda text: re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", HOLDER.sub("", text).lower())
    folder = package_files("dealmart.llm") / "license_texts"
    names = sorted({name for name, _ in FULL_TEXTS.values()})
    counts = {name: Counter(words((folder / f"{name}.txt").read_text("utf-8"))) for name in names}
    frequency = Counter(t for c in counts.values() for t in c)
    uses = defaultdict(list)
    for name, c in counts.items():
        for term, w in weights(c, frequency, len(names)).items():
            uses[term].append((name, w))

    def match(text: str) -> tuple[str | None, float]:
        found = words(text)
        scores = dict.fromkeys(names, 0.0)
        for term, w in weights(Counter(found), frequency, len(names)).items():
            for name, x in uses.get(term, ()):
                scores[name] += w * x
        line = " ".join(found)
        titled = [(-round(scores[name], 9), k) for k, (name, title) in FULL_TEXTS.items() if title in line]
        score, best = min(titled)
        return best, -score

    return match


def match_full_texts(files: DataFrame, path: str, text: str, least: float) -> DataFrame:
    """(path, license, score) of every licence file that holds the full text of a licence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = full_text_matcher()
        for batch in batches:
            found = [(p.as_py(), *match(t.as_py())) for p, t in zip(*batch.columns)]
            found = [x for x in found if x[2] >= least]
            types = [pa.string(), pa.string(), pa.float64()]
            columns = [pa.array([x[i] for x in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "license", "score"])

    own = files.where(F.col(path).rlike(LICENCE_FILE) & F.col(text).rlike(NOTICE))
    return own.select(path, text).mapInArrow(run, "path string, license string, score double")


def match_notices(files: DataFrame, path: str, text: str, least: float, templates: dict[str, list[str]]) -> DataFrame:
    """(path, license, score) of every file whose notice is near enough to a template."""
    spark = files.sparkSession
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: x.rlike(NOTICE))
    # Stored, so that the texts are read once for all uses below.
    notices = cut_lineage(
        files.where(F.col(text).rlike(NOTICE))
        .select(F.col(path).alias("path"), F.explode(terms(F.array_join(lines, "\n"))).alias("term"))
        .groupBy("path", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    frequency = notices.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    total = notices.agg(F.count_distinct("path").alias("total"))
    weight = (1 + F.log("tf")) * (1 + F.log((1 + F.col("total")) / (1 + F.coalesce("df", F.lit(0)))))

    wordings = [(k, i, x) for k, texts in sorted(templates.items()) for i, x in enumerate(texts)]
    names = spark.createDataFrame(wordings, "license string, wording int, text string")
    known = (
        names.select("license", "wording", F.explode(terms(F.col("text"))).alias("term"))
        .groupBy("license", "wording", "term").agg(F.count(F.lit(1)).alias("tf"))
        .join(frequency, "term", "left").join(F.broadcast(total))
        .select("license", "wording", "term", weight.alias("w"))
    )
    length = known.groupBy("license", "wording").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    # One row per term of the templates, a table of fixed size.
    known = known.join(length, ["license", "wording"]).groupBy("term").agg(
        F.collect_list(F.struct("license", "wording", (F.col("w") / F.col("length")).alias("w"))).alias("uses")
    )
    weighted = notices.join(frequency, "term").join(F.broadcast(total)).select("path", "term", weight.alias("w"))
    products = weighted.join(F.broadcast(known), "term", "left")
    norms = weighted.groupBy("path").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    scores = (
        products.select("path", "w", F.explode("uses").alias("use"))
        .groupBy("path", F.col("use.license").alias("license"), F.col("use.wording").alias("wording"))
        .agg(F.sum(F.col("w") * F.col("use.w")).alias("dot"))
        .join(norms, "path")
        .select("path", "license", F.round(F.col("dot") / F.col("norm"), 9).alias("score"))
    )
    top = scores.groupBy("path").agg(F.max("score").alias("score"))
    return scores.join(top, ["path", "score"]).where(F.col("score") >= least).groupBy("path", "score").agg(F.min("license").alias("license"))


def directories(path: Column) -> Column:
    """Every directory above a path, the root ``""`` first."""
    steps = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda i: F.array_join(F.slice(steps, 1, i), "/"))


def scan_licenses(
    files: DataFrame,
    path: str = "path",
    text: str = "text",
    least: float = 0.5,
    templates: dict[str, list[str]] = TEMPLATES,
    least_whole: float = 0.9,
) -> DataFrame:
    """Per file: path, license, score and origin (``notice``, ``directory`` or null)."""
    whole = match_full_texts(files, path, text, least_whole).withColumn("whole", F.lit(True))
    notices = match_notices(files, path, text, least, templates).withColumn("whole", F.lit(False))
    own = cut_lineage(
        whole.unionByName(notices).groupBy("path")
        .agg(F.max_by(F.struct("license", "score"), "whole").alias("best")).select("path", "best.*")
    )
    above = (
        own.where(F.col("path").rlike(LICENCE_FILE))
        .withColumn("directory", F.regexp_replace("path", "(^|/)[^/]*$", ""))
        .groupBy("directory")
        .agg(F.min_by("license", "path").alias("inherited"))
    )
    marked = files.select(F.col(path).alias("path")).join(own, "path", "left")
    nearest = (
        marked.where(F.col("license").isNull())
        .select("path", F.explode(directories(F.col("path"))).alias("directory"))
        .join(above, "directory")
        .groupBy("path")
        .agg(F.max_by("inherited", F.length("directory")).alias("inherited"))
    )
    return marked.join(nearest, "path", "left").select(
        "path",
        F.coalesce("license", "inherited").alias("license"),
        "score",
        F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory").alias("origin"),
    )
