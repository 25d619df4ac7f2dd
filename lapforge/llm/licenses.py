"""Licences of the files of source trees.

Files are read by the lines in which they name a licence or copyright, licence
files also by their whole text; the better match counts. These readings are
compared with short notices and full licence texts by the cosine of their TF-IDF
vectors; where a text names a licence and version, only that one comes into
question, and none if it is not listed. Files that state nothing inherit the licence of the licence file
nearest above them in their tree.

Equal statements are compared once, however many files carry them. Results for
odd rows: a NULL text states nothing; a file without a path keeps what it
states and inherits nothing; where a directory holds licence files of several
licences, the best match counts, ties by name; repeated rows are treated alike;
an empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache
from importlib.resources import files as packaged

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.llm.common import bind, stored

LICENSES = [
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0",
    "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0",
]
# Short notices by which files state the common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the 2-clause BSD license."),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
GNU_NOTICES = [
    "This work is licensed under the GNU {long}, version {version}.",
    "Licensed under the GNU {short}, version {version}.",
    # The lines of the usual source header that name the licence.
    "it under the terms of the GNU {long} as published by the Free Software Foundation; either version {version} of the "
    "License, or GNU {long} for more details. You should have received a copy of the GNU {long} along with this program; "
    "if not, see https://www.gnu.org/licenses/.",
]
GNU_NAMES = {"GPL": "General Public License", "LGPL": "Lesser General Public License"}
# Long forms of licence names, and what stands for them when names are compared.
SHORT_NAMES = [
    ("creative commons attribution", "cc by"), (" non ?commercial", " nc"), (" share ?alike", " sa"), (" no ?deriv[a-z]*", " nd"),
    ("creative commons zero|cc0", "cc0"), ("affero (gpl|general public licen[cs]e)", "agpl"),
    ("(lesser|library) general public licen[cs]e", "lgpl"), ("general public licen[cs]e", "gpl"),
    ("mozilla public licen[cs]e", "mpl"), ("mit licen[cs]e", "mit"), ("([23]) clause bsd", "bsd $1 clause"),
]
# Names of licences, listed above or not. "X public license" names any other.
NAMED = (
    r"\b(agpl|lgpl|gpl|mpl|apache|cc0|cc by(?: nc)?(?: sa| nd)?|bsd|mit|artistic|boost|cddl|eupl|isc|odbl|ofl|php|python|unlicense"
    r"|wtfpl|zlib|(?!(?:a|any|commons|international|our|such|the|this)\b)[a-z]+(?= public licen[cs]e\b))(?![a-uw-z])"
)
# Licences whose name alone tells which.
WITHOUT_VERSION = ["mit", "cc0"]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
STATES_LICENSE = r"(?i)licen[cs]e|copyright|spdx|public domain|permission is hereby granted|redistribution and use"
LEAST_SIMILARITY = 0.4
# Legal texts resemble each other: different licences reach 0.8, a licence with other names in it 0.95.
LEAST_FULL_SIMILARITY = 0.85


@lru_cache(maxsize=1)
def full_texts() -> list[tuple[str, str]]:
    """Names and full texts of the common licences."""
    found = (f for f in packaged("lapforge.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in found)


def notices() -> list[tuple[str, str]]:
    """Licences and the short texts by which files state them."""
    found = [*NOTICES, *[(name, f"SPDX-License-Identifier: {name}") for name in LICENSES]]
    for name in LICENSES:
        short, _, version = name.partition("-")
        if short in GNU_NAMES:
            text = {"long": GNU_NAMES[short], "short": short, "version": version.removesuffix(".0")}
            found += [(name, notice.format(**text)) for notice in GNU_NOTICES]
            found += [(name, f"SPDX-License-Identifier: {name}-{which}") for which in ("only", "or-later")]
    return found


def named_license(text: Column) -> Column:
    """The first licence a text names, with its version: ``gpl 3``, ``cc by sa 4``, ``bsd 2``, or ''."""
    plain = F.regexp_replace(F.lower(text), "[^a-z0-9.]+", " ")
    for long, short in SHORT_NAMES:
        plain = F.regexp_replace(plain, long, short)

    def read(plain: Column) -> Column:
        name = F.regexp_extract(plain, NAMED, 1)
        version = F.regexp_extract(plain, NAMED + r"[^0-9]{0,120}?([0-9](?:\.[0-9])?)", 2)
        clauses = F.regexp_extract(plain, r"\bbsd[^0-9]{0,20}([23]) clause", 1)
        version = F.when(name.isin(WITHOUT_VERSION), "").when(name == "bsd", clauses).otherwise(version)
        return F.btrim(F.concat_ws(" ", name, F.regexp_replace(version, r"\.0$", "")))

    return bind(plain, read)


def _same_license(stated: Column, template: Column) -> Column:
    """Whether a text that names ``stated`` may state the licence ``template``."""
    return (stated == "") | (stated == template) | ((stated == "bsd") & template.startswith("bsd"))


def _terms(text: Column) -> Column:
    words = F.transform(F.split(F.lower(text), r"[^a-z0-9.]+"), lambda w: F.trim(w, F.lit(".")))
    return F.array_remove(words, "")


def _weighted(terms: DataFrame, frequency: DataFrame, files: int) -> DataFrame:
    """Terms (``key``, ``term``, ``n``) with TF-IDF weights scaled to unit length per key."""
    weighed = terms.join(frequency, "term", "left").withColumn(
        "weight",
        (1 + F.log("n")) * (1 + F.log(F.lit(1.0 + files) / (1 + F.coalesce("files", F.lit(0))))),
    )
    norms = weighed.groupBy(F.col("key").alias("of")).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighed.join(norms, F.col("key") == F.col("of")).select(
        "key", "term", (F.col("weight") / F.col("norm")).alias("weight")
    )


def matched_statements(statements: DataFrame, known_notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Best template of each distinct statement (``stated``, its key, and ``readings``), with its similarity.

    A statement that names a licence is compared with the templates of that one only.
    """
    distinct = stored(
        statements.where("stated IS NOT NULL").groupBy("stated")
        .agg(F.any_value("readings").alias("readings"), F.count("*").alias("files")),
        "statements",
    )
    total = distinct.agg(F.sum(F.col("files") * F.size("readings"))).first()[0] or 0
    readings = distinct.select("stated", "files", F.posexplode("readings").alias("reading", "text"))
    terms = readings.withColumn("named", named_license(F.col("text"))).select(
        F.struct("stated", "reading", "named").alias("key"), "files", F.explode(_terms(F.col("text"))).alias("term")
    )
    terms = terms.groupBy("key", "files", "term").agg(F.count("*").alias("n"))
    frequency = terms.groupBy("term").agg(F.sum("files").alias("files"))
    known = [(name, text, LEAST_SIMILARITY) for name, text in known_notices or notices()]
    known += [(name, text, LEAST_FULL_SIMILARITY) for name, text in full_texts()]
    rows = F.array(
        *[
            F.struct(F.struct(F.lit(i).alias("at"), F.lit(name).alias("name"), F.lit(least).alias("least")).alias("key"), F.lit(text).alias("text"))
            for i, (name, text, least) in enumerate(known)
        ]
    )
    templates = (
        statements.sparkSession.range(1)
        .select(F.explode(rows).alias("t"))
        .select(F.col("t.key").withField("named", named_license(F.col("t.key.name"))).alias("key"), "t.text")
        .select("key", F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy("key", "term")
        .agg(F.count("*").alias("n"))
    )
    weights = _weighted(templates, frequency, total).select(
        F.col("key").alias("template"), "term", F.col("weight").alias("template_weight")
    )
    similar = (
        _weighted(terms.drop("files"), frequency, total)
        .join(F.broadcast(weights), "term")
        .groupBy("key", "template")
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("similarity"))
        .where((F.col("similarity") >= F.col("template.least")) & _same_license(F.col("key.named"), F.col("template.named")))
        .select("key.stated", F.col("template.name").alias("license"), "similarity")
    )
    return similar.groupBy("stated").agg(
        F.max("similarity").alias("similarity"),
        F.min_by("license", F.struct(-F.round("similarity", 9), F.col("license"))).alias("license"),
    )


def scan_licenses(files: DataFrame, known_notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence of every file (``doc_id``, ``path``, ``text``) and where it comes from."""
    naming = F.array_join(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(STATES_LICENSE)), "\n"
    )
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    readings = F.array_distinct(F.when(is_license, F.array(naming, "text")).otherwise(F.array(naming)))
    stated = stored(
        files.select(
            F.col("doc_id").cast("long").alias("doc_id"), "path", is_license.alias("is_license_file"),
            F.filter(readings, lambda t: t != "").alias("readings"),
        ).withColumn("stated", F.when(F.size("readings") > 0, F.sha2(F.to_json("readings"), 256))),
        "license-files",
    )
    matched = stored(matched_statements(stated, known_notices), "license-matches")
    own = stated.drop("readings").join(matched, "stated", "left").drop("stated")
    folder = F.regexp_replace("path", "[^/]*$", "")
    by_folder = (
        own.where("is_license_file AND license IS NOT NULL")
        .groupBy(folder.alias("folder"))
        .agg(F.min_by("license", F.struct(-F.round("similarity", 9), F.col("license"))).alias("folder_license"))
    )
    by_folder = stored(by_folder, "license-folders")
    # Every folder that holds files, with the nearest licensed folder at or above it.
    parts = F.split("inner", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n > 0, F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))).otherwise(""),
    )
    inherited = (
        own.where("path IS NOT NULL").select(folder.alias("inner")).distinct()
        .select("inner", F.explode(above).alias("folder"))
        .join(by_folder, "folder")
        .groupBy("inner")
        .agg(F.max_by(F.struct("folder", "folder_license"), F.length("folder")).alias("nearest"))
    )
    return own.join(inherited, folder == F.col("inner"), "left").select(
        "doc_id",
        "path",
        F.coalesce("license", "nearest.folder_license").alias("license"),
        "similarity",
        F.when(F.col("license").isNull(), F.col("nearest.folder")).alias("inherited_from"),
    )
