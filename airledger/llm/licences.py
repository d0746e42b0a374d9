"""Detect licence texts and notices by the digest of their canonical form.

Canonicalisation loosely follows the SPDX matching guidelines: case, whitespace, punctuation,
comment markers, list numbering and copyright lines are ignored, and equivalent spellings are
normalised. All matching uses native Spark expressions.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.documents import select_id_and_text
from airledger.llm.scratch import materialise

# Variant spellings mapped to their canonical form. Applied after spaces and hyphens are removed,
# so "per cent" and "percent", or "sub-license" and "sublicense", already match.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# SPDX identifiers mapped to the licence names used in one-line notices.
LICENCE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "Zlib": ("zlib License",),
}

# Phrases that precede the licence name in a one-line notice.
NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This file is licensed under",
    "This project is licensed under",
    "This work is licensed under",
    "License:",
    "SPDX-License-Identifier:",
)

# Licences with no full text in ``licence_texts``. Use ``read_licences`` to supply it.
NOTICE_ONLY_LICENCES = ("AGPL-3.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0")

# Licences whose recommended source file header is also in ``licence_texts``.
_LICENCES_WITH_HEADER = ("Apache-2.0", "MPL-2.0")

NO_LICENCE_GRANTED = "LicenseRef-All-Rights-Reserved"

# Require a copyright symbol or year, so a wrapped line starting "copyright notice" does not match.
_PUNCTUATION = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|[<\[{]|\d{4})|©|\(c\)[ \t]*+\d{4}).*+"
_RIGHTS_RESERVED = rf"(?:\r?\n{_PUNCTUATION}all rights reserved{_PUNCTUATION}$)?"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_IGNORED_LINE_START = (
    rf"(?md)^{_PUNCTUATION}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_NUMBER})"
)


def canonicalise_lines(text: Column) -> Column:
    """Reduce text to the lowercase letters and digits used for matching, keeping line breaks."""
    text = F.regexp_replace(F.lower(text), _IGNORED_LINE_START, "")
    return F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _hash_canonical_lines(lines: Column) -> Column:
    """Return the SHA-256 of canonical lines, ignoring line wrapping and spelling variants."""
    text = F.replace(lines, F.lit("\n"), F.lit(""))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.sha2(text, 256)


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` for common licences, their headers and one-line notices."""
    rows = [(NO_LICENCE_GRANTED, "All rights reserved.")]
    for licence, names in LICENCE_NAMES.items():
        aliases = [
            f"{article}{name}" for name in (licence, *names) for article in ("", "the ")
        ]
        rows += [
            (licence, f"{prefix} {name}")
            for prefix in NOTICE_PREFIXES
            for name in aliases
        ]
        titles = ["", *aliases, *(f"{name} ({licence})" for name in aliases)]
        rows += [
            (licence, f"{title}\n{text}")
            for text in _read_licence_texts(licence)
            for title in titles
        ]
    return spark.createDataFrame(rows, "licence string, text string")


def _read_licence_texts(licence: str) -> list[str]:
    """Read a licence's bundled full text and header, if any. Raise if a file is missing."""
    names = [] if licence in NOTICE_ONLY_LICENCES else [f"{licence}.txt"]
    if licence in _LICENCES_WITH_HEADER:
        names.append(f"{licence}.header.txt")
    return [
        (files(__package__) / "licence_texts" / name).read_text("utf-8")
        for name in names
    ]


def read_licences(spark: SparkSession, path: str) -> DataFrame:
    """Read licences from a directory of ``<licence>.txt`` files, such as the SPDX licence list."""
    texts = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return texts.select(name.alias("licence"), F.col("value").alias("text"))


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Return each document's canonical ``digest`` and the sorted ``licences`` found in it.

    ``is_licence_text`` is true if the full text matches a known licence. Each paragraph and line is
    also looked up on its own to detect headers and notices. Matching is by exact digest, so a
    licence with one word changed is not recognised.

    ``licences`` defaults to ``load_known_licences`` and must have the same columns. Texts that are
    null or have no words never match. Rows are deduplicated by ``doc_id`` and digest.
    """
    licences = load_known_licences(docs.sparkSession) if licences is None else licences
    lookup = licences.select(
        "licence", canonicalise_lines(F.col("text")).alias("lines")
    )
    lookup = lookup.filter(F.col("lines").rlike(r"[^\n]"))
    lookup = lookup.select(
        "licence", _hash_canonical_lines(F.col("lines")).alias("part_digest")
    ).distinct()
    lookup = materialise(lookup, "licence_digests")

    lines = F.col("lines")
    # Use explode to evaluate each expression once; a plain projection is inlined at every use.
    texts = select_id_and_text(docs).select(
        "doc_id", F.explode(F.array(canonicalise_lines(F.col("text")))).alias("lines")
    )
    texts = texts.withColumn("digest", F.explode(F.array(_hash_canonical_lines(lines))))
    fragments = F.array_union(F.split(lines, r"\n\n"), F.split(lines, "\n"))
    parts = texts.select(
        "doc_id",
        "digest",
        F.posexplode(
            F.concat(F.array(F.lit("")), F.array_remove(fragments, lines))
        ).alias("n", "part"),
    )
    is_full_text = F.col("n") == 0
    part_digest = F.when(is_full_text, F.col("digest")).otherwise(
        _hash_canonical_lines(F.col("part"))
    )
    parts = parts.select("doc_id", "digest", "n", part_digest.alias("part_digest"))

    is_match = F.col("licence").isNotNull()
    joined = parts.join(lookup, "part_digest", "left").filter(is_full_text | is_match)
    return joined.groupBy("doc_id", "digest").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.bool_or(is_full_text & is_match).alias("is_licence_text"),
    )
