"""Tests for line deduplication against a brute-force count of line occurrences."""

import re
from collections import defaultdict
from random import Random

import pytest

from airledger.llm.line_dedup import (
    apply_bitmaps,
    drop_common_lines,
    build_keep_bitmaps,
    decode_bitmap,
)
from airledger.session import temporary_settings
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import assert_preserves_columns, documents, make_degenerate_rows


def normalize_line(line):
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def brute_force(rows, min_documents, keep_first):
    occurrences_by_line = defaultdict(set)
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[normalize_line(line)].add(
                ((doc_id is not None, doc_id), position)
            )

    def should_keep(doc_id, position, line):
        occurrences = occurrences_by_line[normalize_line(line)]
        is_first = min(occurrences) == ((doc_id is not None, doc_id), position)
        is_rare = len({doc_key for doc_key, _ in occurrences}) < min_documents
        return not normalize_line(line) or is_rare or (keep_first and is_first)

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if should_keep(doc_id, position, line)
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def make_duplicate_line_rows():
    rng = Random(3)
    line_pool = [
        "Menu",
        " MENU\t",
        "menu\r",
        "",
        " ",
        "Été",
        "été",
        *(f"line {n}" for n in range(60)),
    ]
    rows = [(n, "\n".join(["banner", *rng.choices(line_pool, k=4)])) for n in range(60)]
    return [*rows, (None, "banner\nline 1"), rows[0], *make_degenerate_rows()]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("rows_per_batch", [7, 10_000])
def test_deduplication_is_independent_of_arrow_batch_boundaries(
    spark, keep_first, rows_per_batch
):
    rows = make_duplicate_line_rows()
    docs = documents(spark, rows)
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    with temporary_settings(spark, settings):
        bitmaps = build_keep_bitmaps(docs, min_documents=4, keep_first=keep_first)
    cleaned = apply_bitmaps(docs, bitmaps).select(
        "document.doc_id", "n_lines", "n_dropped", "kept"
    )
    assert_rows_equal(cleaned, brute_force(rows, 4, keep_first))


def test_bitmap_is_compact_and_decodes_correctly(spark):
    text = "\n".join("shared" if n == 5 else str(n) for n in range(20_000))
    row = (
        build_keep_bitmaps(documents(spark, [(1, text), (2, "shared")]), 2)
        .filter("doc_id = 1")
        .first()
    )
    assert len(row.keep) < 50
    assert (~decode_bitmap(row.keep, row.n_lines)).nonzero()[0].tolist() == [5]


def test_drops_emptied_documents_and_ignores_duplicates_within_a_document(spark):
    rows = [(1, "a\nb"), (2, "A\n \nb"), (3, "a\nc\nc\nc"), (4, ""), (5, None)]
    docs = documents(spark, rows)
    deduplicated = drop_common_lines(docs, min_documents=2, keep_first=True)
    assert get_physical_plan(deduplicated).count("_kept_lines(") == 1
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [rows[0], (3, "c\nc\nc"), *rows[3:]]
    )
    assert_preserves_columns(deduplicated, docs)
