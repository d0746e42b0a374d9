"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.llm import jaccard_join
from airledger.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from airledger.llm.partenum import PartEnum
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    assert_preserves_columns,
    documents,
    replace_random_words,
    make_degenerate_rows,
    random_prose,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if overlap := len(left & right):
            similarity = Fraction(overlap, len(left) + len(right) - overlap)
            if similarity >= Fraction(str(threshold)):
                yield a, b, float(similarity)


def brute_force(rows, width, threshold):
    components = [{i} for i in range(len(rows))]
    for a, b, _ in brute_force_similar_pairs(rows, width, threshold):
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    for (doc_id, text), component in zip(rows, components):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingles(text, width)), min(ids, default=None)


def make_near_duplicate_rows():
    """Build near-threshold variants, an edit chain, texts sharing a passage and short texts."""
    rng = Random(5)
    original = random_prose(rng, 120)
    passage = random_prose(rng, 60)
    chain = [random_prose(rng, 200)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [replace_random_words(rng, original, rng.randrange(6)) for _ in range(70)]
    texts += [f"{passage} {random_prose(rng, rng.randrange(1, 30))}" for _ in range(40)]
    texts += [
        *chain,
        "one two",
        "ONE\ttwo ",
        "one",
        "two one",
        "É b",
        "é b",
        "a " * 6,
        "a " * 9,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 600), st.integers(30, 100), st.randoms(use_true_random=True))
def test_signature_overlap_at_threshold_exceeds_both_spare_counts(
    overlap, percent, rng
):
    num_differences = overlap * (100 - percent) // percent
    values = np.array(
        [rng.getrandbits(64) for _ in range(overlap + num_differences)], np.uint64
    )
    num_left_only = rng.choice(
        [0, num_differences // 2, rng.randint(0, num_differences)]
    )
    scheme = PartEnum(Fraction(percent, 100))
    signatures = (
        scheme.signatures(np.sort(subset))
        for subset in (values[: num_left_only + overlap], values[num_left_only:])
    )
    assert any(
        len(np.intersect1d(left.values, right.values)) > max(left.spare, right.spare)
        for left, right in itertools.product(*signatures)
        if left.band == right.band
    )


@pytest.mark.parametrize(
    ("width", "threshold", "shingles_per_block"),
    [(4, 0.85, 1_000_000), (5, 0.8, 1_500)],
)
def test_components_match_brute_force(spark, width, threshold, shingles_per_block):
    rows = make_near_duplicate_rows()
    rows += [(None, rows[0][1]), *make_degenerate_rows()]
    result = similarity_components(
        documents(spark, rows), width, threshold, shingles_per_block
    )
    expected = brute_force(rows, width, threshold)
    assert_rows_equal(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_finds_all_distinct_text_pairs_at_or_above_threshold(spark):
    numbers = [str(n) for n in range(24)]
    rows = [
        *make_near_duplicate_rows(),
        *((900 + n, " ".join(numbers[:n])) for n in (19, 20, 24)),
    ]
    unique_rows = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(rows)}.values()
    )
    expected = [
        (unique_rows[a][0], unique_rows[b][0], similarity)
        for a, b, similarity in brute_force_similar_pairs(unique_rows, 5, 0.8)
    ]
    assert (920, 924, 0.8) in expected
    assert_rows_equal(
        similar_pairs(documents(spark, rows), shingles_per_block=4_000), expected
    )


@pytest.mark.parametrize(("own_words", "components"), [(1, 1), (14, 600)])
def test_comparison_cost_is_linear_in_group_size(
    spark, monkeypatch, own_words, components
):
    template = random_prose(Random(7), 100)
    max_group_sizes = []
    original_compare = jaccard_join._compare

    def compare_spy(tiles, **kwargs):
        max_group_sizes.append(
            tiles.groupBy("hood").count().agg(F.max("count")).first()[0] or 0
        )
        return original_compare(tiles, **kwargs)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    rows = [
        (n, " ".join([template, *(f"{n}-{k}" for k in range(own_words))]))
        for n in range(600)
    ]
    result = similarity_components(documents(spark, rows), shingles_per_block=6_000)
    assert result.select("component_id").distinct().count() == components
    assert 600 < sum(max_group_sizes) <= 2 * 600


def test_deduplication_keeps_one_row_per_component(spark):
    rng = Random(6)
    text = random_prose(rng, 300)
    other_text = random_prose(rng, 300)
    rows = [
        (7, text),
        (3, replace_random_words(rng, text, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
    ]
    docs = documents(spark, [*rows, (9, ""), (10, ""), (11, None)])
    deduplicated = drop_near_duplicates(docs)
    assert_rows_equal(deduplicated.select("doc_id"), zip([3, 8, 9, 10, 11]))
    assert_preserves_columns(deduplicated, docs)
    assert "NestedLoopJoin" not in get_physical_plan(deduplicated)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        similarity_components(documents(spark, []), threshold=0)
