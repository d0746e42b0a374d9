"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary join.

Pair merging is the expensive part of BPE, and most words in a corpus are repeats. Each distinct
word is therefore encoded exactly once across the whole corpus:

1. Split the texts into words and dictionary-encode each block of documents, giving a list of
   distinct words and, for every word position, an index (slot) into that list.
2. Hash-partition the word lists across the shards of the lookup table. Each shard encodes a word
   on first occurrence, caches the result, and returns the token ids for each block's words.
3. Join the encoded words back to the blocks and reassemble the token ids in document order.

Blocks are stored in a bucketed table, so only word lists are shuffled, and even a frequent word
such as "the" is shuffled only once per block.
"""

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from airledger.llm.batches import (
    Batches,
    list_lengths,
    lengths_to_offsets,
    rebatch,
    returning_memory,
    task_unique_ids,
    to_arrays,
    to_bytes,
    decode_int_list_column,
)
from airledger.llm.documents import select_id_and_text
from airledger.llm.scratch import get_shuffle_partitions, materialise_bucketed
from airledger.llm.vocabulary import SPACE_BOUNDARY_PATTERN, Vocabulary

# Each block has one row with ``slots`` per document and one row with ``words`` per shard.
_BLOCK_SCHEMA = "block bigint, doc_id bigint, slots binary, shard int, words binary"

# Delimiters for the compressed lists. The byte never occurs in UTF-8, nor the id in a vocabulary.
_WORD_SEPARATOR = b"\xff"
_END_OF_WORD = -1

_TOKENS_PER_BATCH = 250_000

# UTF-8 encodings of the characters with the Unicode White_Space property.
_WHITE_SPACE = [
    char.encode()
    for char in "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
]
_WHITE_SPACE_LAST_BYTE_MASK = np.isin(
    np.arange(256), [char_bytes[-1] for char_bytes in _WHITE_SPACE]
)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    words_per_block: int = 2_500_000,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row, returning its ``doc_id`` and token ``ids``.

    No special tokens, truncation or padding are applied. Null text produces no ids. The lookup
    table has at least one shard per input partition, and each task holds one shard in memory.

    With ``as_bytes``, ids are packed as 32-bit integers into one binary value, which ``packing``
    also accepts. Spark copies a binary value in one step, but an array element by element.
    """
    shards = max(get_shuffle_partitions(docs.sparkSession), docs.rdd.getNumPartitions())
    blocks = _build_word_blocks(
        select_id_and_text(docs), vocabulary.word_boundary, words_per_block, shards
    )
    blocks = materialise_bucketed(blocks, "block", "word_blocks")

    word_lists = blocks.filter("shard IS NOT NULL").select("block", "shard", "words")
    encoded_words = word_lists.repartitionById(shards, "shard").mapInArrow(
        partial(_encode_words, vocabulary=vocabulary),
        "block bigint, shard int, ids binary",
    )
    doc_slots = blocks.filter("shard IS NULL").select("block", "doc_id", "slots")
    cogrouped = doc_slots.groupBy("block").cogroup(encoded_words.groupBy("block"))
    if as_bytes:
        return cogrouped.applyInArrow(
            _assemble_token_bytes, "doc_id bigint, ids binary"
        )
    return cogrouped.applyInArrow(_assemble_token_ids, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id``, ``n_tokens``, ``id_bytes`` and ``text``.

    ``id_bytes`` holds the decoded ids as little-endian 32-bit integers. Null and out-of-vocabulary
    ids are dropped, special tokens are rendered as text, and invalid UTF-8 is replaced with
    U+FFFD. The broadcast join keeps each document's tokens contiguous and in order, so documents
    are reassembled without a shuffle.
    """
    ids, pieces = zip(*vocabulary.pieces.items())
    vocab_table = pa.table(
        {"id": pa.array(ids, pa.int32()), "piece": pa.array(pieces, pa.binary())}
    )
    tokens = encoded.select(
        F.col("doc_id").cast("bigint"),
        F.posexplode_outer(F.col("ids").cast("array<int>")).alias("position", "id"),
    )
    token_pieces = tokens.join(
        F.broadcast(encoded.sparkSession.createDataFrame(vocab_table)), "id", "left"
    )
    decoded = token_pieces.mapInArrow(
        partial(_decode_tokens, separator=vocabulary.piece_separator),
        "doc_id bigint, id_bytes binary, text string",
    )
    return decoded.selectExpr(
        "doc_id", "length(id_bytes) DIV 4 AS n_tokens", "id_bytes", "text"
    )


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split UTF-8 texts into binary words on ``SPACE_BOUNDARY_PATTERN``. Texts must be non-null."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_inner_space = np.append(data == ord(" "), False)
    is_inner_space[offsets] = False
    space_positions = np.flatnonzero(is_inner_space).astype(np.int32)
    split_points = space_positions[~_follows_white_space(data, space_positions)]

    splits_before = np.searchsorted(split_points, offsets)
    word_offsets = np.insert(split_points, splits_before, offsets)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(splits_before + np.arange(len(offsets)), words)


def _follows_white_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(positions), bool)
    candidates = np.flatnonzero(
        _WHITE_SPACE_LAST_BYTE_MASK.take(data.take(positions - 1))
    )
    for char_bytes in _WHITE_SPACE:
        matches = candidates
        for lookback, byte in enumerate(reversed(char_bytes), start=1):
            matches = matches[data[positions[matches] - lookback] == byte]
        mask[matches] = True
    return mask


def _build_word_blocks(
    texts: DataFrame, boundary_pattern: str, words_per_block: int, shards: int
) -> DataFrame:
    index_words = partial(_index_words, words_per_block=words_per_block, shards=shards)
    words = F.split("text", boundary_pattern)
    if boundary_pattern != SPACE_BOUNDARY_PATTERN:
        return texts.select("doc_id", words.alias("words")).mapInArrow(
            index_words, _BLOCK_SCHEMA
        )

    # This pattern is zero-width, so words are just offsets into the text and Spark need not
    # serialise them individually. Spark's split is still used to replace invalid UTF-8 with U+FFFD.
    valid_text = F.when(F.is_valid_utf8("text"), F.col("text")).otherwise(
        F.array_join(words, "")
    )
    sanitised = texts.select("doc_id", valid_text.alias("text"))
    return sanitised.mapInArrow(
        lambda batches: index_words(map(_with_words, batches)), _BLOCK_SCHEMA
    )


def _with_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.drop_columns("text").append_column(
        "words", split_before_spaces(batch["text"])
    )


@returning_memory
def _index_words(batches: Batches, words_per_block: int, shards: int) -> Batches:
    blocks = rebatch(batches, "words", words_per_block)
    for rows in map(
        partial(_build_block_rows, shards=shards), blocks, task_unique_ids()
    ):
        yield from rows.to_batches()


def _build_block_rows(docs: pa.RecordBatch, block: int, shards: int) -> pa.Table:
    dict_encoded = docs["words"].flatten().cast(pa.binary()).dictionary_encode()
    words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    shard_ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64) % np.uint64(
        shards
    )
    shard_order = np.argsort(shard_ids, kind="stable")

    slots = (
        pa.array(np.argsort(shard_order), pa.int32())
        .take(dict_encoded.indices)
        .to_numpy()
    )
    slots = to_bytes(
        np.split(slots, lengths_to_offsets(list_lengths(docs["words"]))[1:-1])
    )
    used_shards, shard_starts = np.unique(shard_ids[shard_order], return_index=True)
    word_lists = map(
        _WORD_SEPARATOR.join, np.split(words[shard_order], shard_starts[1:])
    )
    tables = (
        pa.table({"doc_id": docs["doc_id"], "slots": slots}),
        pa.table(
            {
                "shard": used_shards.astype(np.int32),
                "words": [*map(zstandard.compress, word_lists)],
            }
        ),
    )
    rows = pa.concat_tables(tables, promote_options="default")
    return rows.add_column(0, "block", pa.repeat(block, rows.num_rows))


@returning_memory
def _encode_words(batches: Batches, vocabulary: Vocabulary) -> Batches:
    encoder = vocabulary.build_encoder()
    token_cache = {}

    def encode_word_list(compressed: pa.BinaryScalar) -> bytes:
        words = zstandard.decompress(compressed.as_py()).split(_WORD_SEPARATOR)
        uncached = [word for word in words if word not in token_cache]
        for word, ids in zip(uncached, encoder([word.decode() for word in uncached])):
            token_cache[word] = array("i", [*ids, _END_OF_WORD]).tobytes()
        return zstandard.compress(b"".join(map(token_cache.get, words)))

    for batch in batches:
        encoded_words = pa.array(map(encode_word_list, batch["words"]), pa.binary())
        yield batch.select(["block", "shard"]).append_column("ids", encoded_words)


def _assemble_token_batches(docs: pa.Table, encoded_words: pa.Table) -> Batches:
    compressed = encoded_words.sort_by("shard")["ids"].to_pylist()
    delimited_ids = np.frombuffer(
        b"".join(map(zstandard.decompress, compressed)), np.int32
    )
    word_ends = np.flatnonzero(delimited_ids == _END_OF_WORD)
    ids_by_slot = pa.ListArray.from_arrays(
        lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1),
        delimited_ids[delimited_ids != _END_OF_WORD],
    )

    def gather_token_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids_by_position = ids_by_slot.take(batch["slots"].flatten())
        doc_offsets = ids_by_position.offsets.take(
            lengths_to_offsets(list_lengths(batch["slots"]))
        )
        ids = pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    batches = rebatch(
        decode_int_list_column(docs.to_batches(), "slots"), "slots", _TOKENS_PER_BATCH
    )
    return map(gather_token_ids, batches)


def _assemble_token_ids(docs: pa.Table, encoded_words: pa.Table) -> pa.Table:
    return pa.Table.from_batches(_assemble_token_batches(docs, encoded_words))


def _assemble_token_bytes(docs: pa.Table, encoded_words: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        batch.drop_columns("ids").append_column(
            "ids", to_bytes(to_arrays(batch["ids"]))
        )
        for batch in _assemble_token_batches(docs, encoded_words)
    )


@returning_memory
def _decode_tokens(batches: Batches, separator: bytes) -> Batches:
    for tokens in _rebatch_by_document(batches):
        positions = tokens["position"].fill_null(0).to_numpy()
        if np.any((positions != 0) & (np.diff(positions, prepend=-1) != 1)):
            raise RuntimeError(
                "the join with the vocabulary changed the order of the tokens"
            )
        doc_starts = np.flatnonzero(positions == 0)
        in_vocab = tokens["piece"].is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(np.add.reduceat(in_vocab, doc_starts, dtype=int))
        ids = np.split(
            tokens["id"].filter(in_vocab).to_numpy().astype("<u4"), offsets[1:-1]
        )
        pieces = pa.ListArray.from_arrays(offsets, tokens["piece"].filter(in_vocab))
        texts = pc.binary_join(pieces, separator).to_pylist()
        yield pa.record_batch(
            {
                "doc_id": tokens["doc_id"].take(doc_starts),
                "id_bytes": to_bytes(ids),
                "text": [text.decode(errors="replace") for text in texts],
            }
        )


def _rebatch_by_document(batches: Batches) -> Batches:
    """Combine token rows into larger batches that end on document boundaries."""
    buffered, num_rows = [], 0
    for batch in batches:
        if num_rows >= _TOKENS_PER_BATCH:
            doc_start = pc.index(batch["position"].fill_null(0), 0).as_py()
            if doc_start >= 0:
                yield pa.concat_batches([*buffered, batch[:doc_start]])
                buffered = []
                num_rows = 0
                batch = batch[doc_start:]
        buffered.append(batch)
        num_rows += batch.num_rows
    if buffered:
        yield pa.concat_batches(buffered)
