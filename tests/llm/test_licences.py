"""Tests for licence detection across text variants. All copyright holders are fictional."""

import textwrap
from importlib.resources import files

from airledger.llm.licences import (
    LICENCE_NAMES,
    NO_LICENCE_GRANTED,
    read_licences,
    scan_licences,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import documents, make_degenerate_rows

MIT, BSD_2, BSD_3, APACHE = (
    (files("airledger.llm") / "licence_texts" / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0.header")
)
COPYRIGHT_HEADER = "Copyright 2031 Norhalt Works\nAll rights reserved.\n"

# Each case is (text, expected licences, whether the text consists only of a licence).
CASES = [
    (f"MIT License\n\nCopyright (c) 2031 Norhalt Works\n\n{MIT}", ["MIT"], True),
    (f"© Norhalt Works\r\n{textwrap.fill(MIT, 19).upper()}", ["MIT"], True),
    (MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), ["MIT"], True),
    (textwrap.indent(COPYRIGHT_HEADER + BSD_2, " * "), ["BSD-2-Clause"], True),
    (BSD_3.replace("1.", "(a)").replace(" holder", "\nowner"), ["BSD-3-Clause"], True),
    (APACHE.replace("http:", "https:"), ["Apache-2.0"], True),
    (MIT.replace("without restriction", "with restriction"), [], False),
    (f"{MIT} The Software shall be used for good.", [], False),
    (f"Intro.\n\n{textwrap.fill(MIT)}\n\n\nOutro.", ["MIT"], False),
    (
        "Licenced under CC BY-NC 4.0.\nSPDX-License-Identifier: MIT",
        ["CC-BY-NC-4.0", "MIT"],
        False,
    ),
    ("Text.\n\nAll rights reserved.", [NO_LICENCE_GRANTED], False),
    ("It was not released under the MIT License.", [], False),
    ("Copyright 2031 Norhalt Works", [], False),
]


def test_matching_ignores_cosmetic_differences_but_not_wording_changes(spark):
    result = scan_licences(
        documents(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    )
    expected = [(n, *case[1:]) for n, case in enumerate(CASES)]
    assert_rows_equal(result.select("doc_id", "licences", "is_licence_text"), expected)
    assert "Python" not in get_physical_plan(
        result
    ) and "BroadcastHashJoin" in get_physical_plan(result)


def test_detects_full_licence_texts_and_headers(spark):
    licence_dir = files("airledger.llm") / "licence_texts"
    names = sorted(set(LICENCE_NAMES) - {"AGPL-3.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0"})
    names += ["Apache-2.0.header", "MPL-2.0.header"]
    texts = {name: (licence_dir / f"{name}.txt").read_text("utf-8") for name in names}
    assert (
        "Grant of Patent License" in texts["Apache-2.0"]
        and "Exhibit B" in texts["MPL-2.0"]
    )

    commented = (
        textwrap.indent(COPYRIGHT_HEADER + text.upper(), "# ")
        for text in texts.values()
    )
    result = scan_licences(documents(spark, enumerate(commented)))
    expected = [
        (n, [name.removesuffix(".header")], True) for n, name in enumerate(names)
    ]
    assert_rows_equal(result.select("doc_id", "licences", "is_licence_text"), expected)


def test_degenerate_rows_do_not_match_empty_licences(spark):
    licences = spark.createDataFrame(
        [("A", "\n-\n"), ("B", None)], "licence string, text string"
    )
    result = scan_licences(documents(spark, make_degenerate_rows()), licences)
    expected = [(doc_id, [], False) for doc_id, _ in set(make_degenerate_rows())]
    assert_rows_equal(result.select("doc_id", "licences", "is_licence_text"), expected)


def test_reads_custom_licences_from_directory(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text("Do as you like,\nbut be kind.\n")
    docs = documents(spark, [(1, "DO AS YOU LIKE BUT BE KIND")])
    result = scan_licences(docs, read_licences(spark, str(tmp_path)))
    assert result.first().licences == ["Made-Up-1.0"]
