"""Tests that word-by-word BPE encoding matches the reference tokenizers' full-text output."""

import json
import os
import re
import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airledger.llm import bpe
from airledger.llm.vocabulary import Vocabulary, load_vocabulary
from airledger.session import temporary_settings
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import documents, make_degenerate_rows


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def make_edge_case_rows():
    rng = Random(8)
    fragments = [
        *" \t\n\r\x0b\x85\xa0 　́'sSΣİßﬁ1.,!é漢🙂",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    return [
        *enumerate(texts),
        (400, "a<|startoftext|>b <|ENDOFTEXT|>"),
        *make_degenerate_rows(),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = []
    for doc_id, text in (rows := make_edge_case_rows()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), as_bytes(ids), decoded))

    vocabulary = load_vocabulary(name)
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, words_per_block=300)
    assert_rows_equal(bpe.decode(encoded_df, vocabulary), expected)


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = load_vocabulary("byte_bpe_multi_50k.tiktoken")
    doc_ids, texts = zip(
        *((doc_id, text or "") for doc_id, text in make_edge_case_rows())
    )
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, make_edge_case_rows()), vocabulary), vocabulary
    )
    id_bytes = map(as_bytes, vocabulary.build_encoder()(texts))
    assert_rows_equal(decoded_df.drop("n_tokens"), zip(doc_ids, id_bytes, texts))


def test_offset_split_matches_regex_split(spark):
    boundary = load_vocabulary("byte_bpe_multi_50k.tiktoken").word_boundary
    all_chars = "".join(f"{chr(code_point)} " for code_point in range(0xD800))
    docs = documents(
        spark, [*make_edge_case_rows(), *enumerate([all_chars, "", " ", " a", "  a "])]
    )
    words = F.split("text", boundary).cast("array<binary>").alias("words")
    table = docs.filter("text IS NOT NULL").select("text", words).toArrow()
    texts = table["text"].combine_chunks()
    expected = table["words"].to_pylist()
    assert bpe.split_before_spaces(texts).to_pylist() == expected
    assert bpe.split_before_spaces(texts[7:90]).to_pylist() == expected[7:90]
    assert (
        bpe.split_before_spaces(texts.cast(pa.large_string())).to_pylist() == expected
    )
    assert bpe.split_before_spaces(pa.array(["", ""])).to_pylist() == [[b""], [b""]]


def test_ids_as_bytes_match_full_text_encoding(spark):
    vocabulary = load_vocabulary("byte_bpe_multi_50k.tiktoken")
    # Synthetic document with deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT -1L AS doc_id, CAST(X'61FF2062' AS STRING) AS text"
    )
    docs = (
        documents(spark, make_edge_case_rows())
        .select("doc_id", "text")
        .union(invalid_utf8_df)
    )
    doc_ids, texts = zip(*make_edge_case_rows(), (-1, "a\ufffd b"))
    id_bytes = map(as_bytes, vocabulary.build_encoder()([text or "" for text in texts]))
    assert_rows_equal(
        bpe.encode(docs, vocabulary, 300, as_bytes=True), zip(doc_ids, id_bytes)
    )


def test_encodes_each_distinct_word_once_and_shuffles_only_word_lists(spark):
    encoded_word_count = spark.sparkContext.accumulator(0)

    def encode_as_lengths(words):
        encoded_word_count.add(len(words))
        return [[len(word)] for word in words]

    docs = documents(spark, [(n, f"a bb a {'c' * (3 + n % 2)}") for n in range(40)])
    encoded_df = bpe.encode(
        docs, Vocabulary(" ", lambda: encode_as_lengths, {}, b""), words_per_block=10
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", get_physical_plan(encoded_df))
    assert len(exchanges) == 2 and "slots" not in str(exchanges)
    assert_rows_equal(encoded_df, [(n, [1, 2, 1, 3 + n % 2]) for n in range(40)])
    assert encoded_word_count.value == 4


def test_decode_skips_unknown_ids_and_preserves_long_documents(spark):
    vocabulary = Vocabulary(" ", None, {1: b"a", 2: b"\xff"}, b"")
    rows = [(1, [1, 7, None, -1, 2]), (2, None), (3, []), (3, [7])]
    long_docs = spark.range(4, 6, numPartitions=1).select(
        "id", F.array_repeat(F.lit(1), 300_001)
    )
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>").union(
        long_docs
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        decoded_df = bpe.decode(encoded_df, vocabulary).select("doc_id", "text")
        expected_long_rows = [(doc_id, "a" * 300_001) for doc_id in (4, 5)]
        assert_rows_equal(
            decoded_df, [(1, "a�"), (2, ""), (3, ""), (3, ""), *expected_long_rows]
        )


def test_rejects_tokenizer_that_may_merge_across_word_boundaries(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    (tmp_path / "joining.json").write_text(
        json.dumps({**config, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="may join words"):
        load_vocabulary("joining.json", tmp_path)
