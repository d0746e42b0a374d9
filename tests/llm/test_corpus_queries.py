"""Tests for the corpus queries on sample and empty tables, and the pipeline on synthetic data."""

import hashlib
import os
import struct
from collections import defaultdict
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airledger.llm import queries
from airledger.llm.packing import SequenceFormat
from airledger.llm.token_files import get_token_dtype
from airledger.llm.vocabulary import load_vocabulary
from airledger.sources.folders import materialize
from tests.comparison import assert_rows_equal
from tests.llm.test_packing import unpack_segments
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_degenerate_rows,
    random_prose,
    write_corpus,
)

QUERIES_WITH_REFERENCE = [
    queries.common_line_removal,
    queries.near_duplicate_components,
    queries.nearest_embeddings,
]
OTHER_QUERIES = [
    queries.document_licences,
    queries.bpe_round_trip,
    queries.document_languages,
    queries.document_quality,
    queries.packed_sequences,
    corpus_pipeline.run,
]


def load_sample_texts(sample_dir):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.mark.parametrize("run", [*QUERIES_WITH_REFERENCE, *OTHER_QUERIES])
def test_empty_input_returns_empty_result(spark, tmp_path, run):
    assert run(spark, write_corpus(tmp_path)).collect() == []


def test_round_trip_digests_match_reference_tokenizer(spark, sample_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)


def test_packed_sequences_decode_to_original_documents(spark, sample_dir):
    vocabulary = load_vocabulary(queries.BYTE_VOCABULARY)
    seq_format = SequenceFormat(
        vocabulary.first_free_id, get_token_dtype(vocabulary.first_free_id)
    )
    id_to_bytes = {**vocabulary.pieces, seq_format.end_of_document: b"<end>"}
    decoded = defaultdict(bytes)
    matrices = queries.packed_sequences(spark, sample_dir).collect()
    for doc_id, _, ids in sorted(unpack_segments(matrices, seq_format)):
        decoded[doc_id] += b"".join(map(id_to_bytes.get, ids))
    assert decoded == {
        n: f"{text}<end>".encode() for n, text in load_sample_texts(sample_dir).items()
    }


def test_each_stage_removes_exactly_the_expected_content(spark, tmp_path):
    rng = Random(1)
    benchmark_item = random_prose(rng, 30)
    boilerplate = random_prose(rng, 10)
    texts = {n: random_prose(rng, 300) for n in range(100)}
    texts |= {n: random_prose(rng, 300).replace(" ", " ### ") for n in range(100, 140)}
    texts |= {n: f"{boilerplate}\n{texts[n]}" for n in range(20, 32)}
    texts |= dict.fromkeys(range(200, 212), texts[1])
    texts |= {
        300: texts[2],
        301: replace_random_words(rng, texts[3], 2),
        400: f"{random_prose(rng, 270)} {benchmark_item}",
    }
    labels = [(n, int(n < 100)) for n in range(140)]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(0, benchmark_item)])

    docs = input_docs = documents(spark, texts.items())
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [range(100, 140), range(200, 212), [300, 301], [400]]
    for (_, stage), dropped_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir), "stage")
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        assert docs.dtypes == input_docs.dtypes
        assert_rows_equal(docs.select("doc_id"), zip(texts))

    texts |= {n: texts[n].removeprefix(f"{boilerplate}\n") for n in range(21, 32)}
    expected = [(n, text, len(text)) for n, text in texts.items()]
    assert_rows_equal(docs.select("doc_id", "text", "n_chars"), expected)
    assert_rows_equal(
        tokenize(spark, docs, data_dir).filter("n_tokens > 0").select("doc_id"),
        zip(texts),
    )


def test_degenerate_rows_pass_through_pipeline(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=make_degenerate_rows())
    )
    expected = [
        (doc_id, bool((text or "").strip()))
        for doc_id, text in set(make_degenerate_rows())
    ]
    assert_rows_equal(result_df.selectExpr("doc_id", "n_tokens > 0"), expected)
