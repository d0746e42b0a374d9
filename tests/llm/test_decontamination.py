"""Tests for latent retrieval and match verification, using injected items and dense references."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.batches import binary_to_int_lists, to_arrays
from airledger.llm.decontamination import (
    MatchCriteria,
    BenchmarkItem,
    drop_contaminated,
    find_contamination,
)
from airledger.llm.latent import fit_latent_space
from airledger.llm.passages import STRIDE, NUM_TERMS, Passages, word_hashes
from airledger.llm.queries import benchmark_contamination
from tests.comparison import assert_rows_equal, collect_sorted_tuples
from tests.llm.texts import (
    assert_preserves_columns,
    documents,
    replace_random_words,
    make_df,
    make_degenerate_rows,
    random_prose,
    words,
)


def dense_term_counts(hashes):
    """Build a dense reference matrix of term counts, with one row per passage."""

    def stride_counts(text, start):
        return np.bincount(
            text[start : start + STRIDE] % NUM_TERMS, minlength=NUM_TERMS + 1
        ).clip(max=1)

    rows = [
        stride_counts(text, start) + stride_counts(text, start + STRIDE)
        for text in to_arrays(binary_to_int_lists(hashes))
        for start in range(0, max(len(text) - STRIDE, min(len(text), 1)), STRIDE)
    ]
    return np.array(rows, np.float32)


def embed_in_prose(rng, passage):
    return f"{random_prose(rng, rng.randrange(200))} {passage} {random_prose(rng, 50)}"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=80), st.lists(st.integers(0, 7), max_size=80)
)
def test_common_subsequence_matches_dynamic_programming_reference(left, right):
    prev_row = [0] * (len(right) + 1)
    for word in left:
        row = [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if word == candidate else max(row[-1], prev_row[i + 1])
            )
        prev_row = row
    assert (
        BenchmarkItem(left, (), np.ones(NUM_TERMS)).common_subsequence(right)
        == prev_row[-1]
    )


def test_word_hashes_ignore_case_and_punctuation():
    plain, formatted = binary_to_int_lists(
        word_hashes(pa.array(["été 12 a 漢 字", "«ÉTÉ»—12,\nA!漢字"]))
    )
    assert plain == formatted and len(plain) == 5


def test_sparse_products_match_dense_products():
    rng = Random(1)
    hashes = word_hashes(
        pa.array([random_prose(rng, n) for n in (0, 1, 16, 17, 32, 33, 700)])
    )
    passages = Passages(binary_to_int_lists(hashes))
    counts = dense_term_counts(hashes)
    term_matrix = np.random.default_rng(0).random((NUM_TERMS + 1, 3), np.float32)
    term_matrix[-1] = 0
    product = passages.times(term_matrix)
    assert np.allclose(product, counts @ term_matrix)
    total = term_matrix.copy()
    passages.add_transposed_times(product, total)
    assert np.allclose(total[:-1], (term_matrix + counts.T @ product)[:-1])
    weights = term_matrix[:, 0]
    assert np.allclose(
        passages.squared_norms(weights), np.square(counts * weights).sum(axis=1)
    )
    assert np.array_equal(
        passages.term_frequencies()[:-1], (counts > 0).sum(axis=0)[:-1]
    )


def test_randomised_svd_approximates_exact_svd(spark):
    rng = Random(2)
    topics = [words(rng, 12) for _ in range(4)]
    texts = [" ".join(rng.choices(topics[n % 7 % 4], k=60)) for n in range(60)]
    hashes = word_hashes(pa.array(texts))
    corpus = spark.createDataFrame(pa.table({"words": hashes})).repartition(3)
    space = fit_latent_space([corpus], rank=4, power_iterations=1)

    matrix = dense_term_counts(hashes) * space.idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) * np.sqrt(len(matrix))
    expected = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[:-5:-1])
    assert space.singular_values == pytest.approx(expected, rel=0.01)
    assert np.linalg.norm(matrix @ space.vectors, axis=0) == pytest.approx(
        expected, rel=0.01
    )


def test_detects_injected_items_across_blocks_without_false_positives(spark):
    rng = Random(3)
    items = [random_prose(rng, rng.randrange(14, 90)) for _ in range(300)]
    copies = [
        embed_in_prose(rng, item.upper().replace(".", " ;")) for item in items[:150]
    ]
    reworded = [
        embed_in_prose(rng, replace_random_words(rng, item, item.count(" ") // 5))
        for item in items[150:]
    ]
    clean = [random_prose(rng, 300) for _ in range(300)]
    rows = [*enumerate([*copies, *reworded, *clean]), *make_degenerate_rows()]
    benchmark = make_df(
        spark, "benchmark", [*enumerate([*items, None, "?"]), (0, items[0])]
    )

    matches = find_contamination(
        documents(spark, rows), benchmark, words_per_block=9_000
    )
    pairs = collect_sorted_tuples(matches.select("doc_id", "item_id"))
    assert len(pairs) == len(set(pairs))
    assert {(n, n) for n in range(150)} <= set(pairs) <= {(n, n) for n in range(300)}
    assert len(pairs) >= 150 + 0.9 * 150


def test_detects_short_items_excerpts_and_paraphrases_when_benchmark_size_exceeds_rank(
    spark,
):
    rng = Random(6)
    items = [
        words(rng, rng.randrange(6, 13) if n % 3 == 0 else 40) for n in range(3_000)
    ]

    def make_contaminated_passage(n):
        paraphrase = [word if i % 2 else "other" for i, word in enumerate(items[n])]
        return " ".join(
            (items[n], items[n][n % 28 :][:13], [*paraphrase, f"answer{n}"])[n % 3]
        )

    docs = documents(
        spark,
        [(n, embed_in_prose(rng, make_contaminated_passage(n))) for n in range(300)],
    )
    rows = [(n, " ".join(item), f"answer{n}") for n, item in enumerate(items)]
    benchmark = spark.createDataFrame(rows, "item_id int, text string, answer string")
    matches = find_contamination(docs, benchmark, answer_column="answer")
    assert_rows_equal(
        matches.select("doc_id", "item_id", "kind"),
        [(n, n, ("copy", "excerpt", "paraphrase")[n % 3]) for n in range(300)],
    )


def test_detects_items_without_answers_regardless_of_cosine_similarity(spark):
    rng = Random(7)
    item = words(rng, 40)
    item[1:40:8] = [f"rare{n}" for n in range(5)]
    copy = ["other" if n % 8 == 1 else word for n, word in enumerate(item)]
    paraphrase = [word if n % 2 else "other" for n, word in enumerate(item)]
    texts = [
        embed_in_prose(rng, " ".join(text)) for text in (copy, paraphrase, item[-13:])
    ]
    texts += [" ".join(item[:7]), " ".join(item[7:14]), *[" ".join(sorted(copy))] * 20]

    docs = documents(spark, enumerate(texts))
    benchmark = [(0, " ".join(item))]
    matches = find_contamination(
        docs, make_df(spark, "benchmark", benchmark), MatchCriteria(min_cosine=2)
    )
    assert_rows_equal(
        matches.select("doc_id", "kind"),
        [(0, "copy"), (1, "paraphrase"), (2, "excerpt")],
    )


def test_paraphrase_match_requires_answer(spark):
    rng = Random(4)
    question = " ".join(words(rng, 30))
    essay = words(rng, 400)
    reworded = " ".join(
        "other" if n % 3 == 0 else w for n, w in enumerate(question.split())
    )
    excerpt = " ".join(essay[99:130])
    passages = [
        question,
        f"{reworded}? Forty-two.",
        f"{reworded}? Two, forty.",
        excerpt,
    ]
    rows = [(n, embed_in_prose(rng, passage)) for n, passage in enumerate(passages)]
    items = [(1, question, "forty two"), (None, " ".join(essay), None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string, words string")

    matches = find_contamination(
        documents(spark, rows), benchmark, answer_column="words"
    )
    assert_rows_equal(
        matches.select("doc_id", "item_id", "kind", "answer_found"),
        [
            (0, 1, "copy", False),
            (1, 1, "paraphrase", True),
            (3, None, "excerpt", False),
        ],
    )


def test_drops_only_contaminated_rows(spark):
    rng = Random(5)
    item = random_prose(rng, 40)
    clean = make_degenerate_rows()
    contaminated = [
        (9_004, item),
        (None, embed_in_prose(rng, item)),
        (1, f"{random_prose(rng, 30_000)} {item}"),
    ]
    docs = documents(spark, [*clean, *contaminated])
    filtered = drop_contaminated(docs, make_df(spark, "benchmark", [(0, item)]))
    assert_rows_equal(filtered.select("doc_id", "text"), clean)
    assert_preserves_columns(filtered, docs)


def test_sample_contamination_matches_brute_force_search(spark, sample_dir):
    def read_normalized_texts(name):
        ids, texts = pq.read_table(f"{sample_dir}/{name}.parquet").columns[:2]
        normalized = (
            re.sub(r"\W+", " ", f" {text} ".lower()) for text in texts.to_pylist()
        )
        return list(zip(ids.to_pylist(), normalized))

    items = read_normalized_texts("benchmark")
    docs = read_normalized_texts("documents")
    expected = [
        (doc_id, n) for doc_id, text in docs for n, item in items if item in text
    ]
    assert expected
    assert_rows_equal(
        benchmark_contamination(spark, sample_dir).select("doc_id", "item_id"), expected
    )
