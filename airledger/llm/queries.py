"""Queries that run the operators with production settings on a data directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import bpe
from airledger.llm.decontamination import find_contamination
from airledger.llm.documents import held_out, read_corpus_table
from airledger.llm.jaccard_join import similarity_components
from airledger.llm.language_id import identify_languages, train_language_model
from airledger.llm.licences import scan_licences
from airledger.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from airledger.llm.packing import SequenceFormat, write_packed
from airledger.llm.quality import RuleEnsemble, score_quality, train_quality_model
from airledger.llm.scratch import materialise
from airledger.llm.token_files import get_token_dtype
from airledger.llm.top_k import build_index, quantise, search_index
from airledger.llm.vocabulary import load_vocabulary
from airledger.sources.folders import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match evidence."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents; return line counts and cleaned text hashes."""
    docs = _read_documents(spark, data_dir)
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents=10))
    kept_sha256 = F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", kept_sha256)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and notices that make up all or part of each document."""
    return scan_licences(_read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(WORD_VOCABULARY)
    digests = bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
    return materialise(digests, "token_digests", narrow=True)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    components = similarity_components(
        _read_documents(spark, data_dir), width=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(F.col("doc_id"))
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, quality_model(spark, docs, data_dir)).select(
        "document.doc_id",
        held_out(F.col("document.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE and write them as packed 2,048-token sequences."""
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    seq_format = SequenceFormat(
        vocabulary.first_free_id, get_token_dtype(vocabulary.first_free_id)
    )
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary, as_bytes=True)
    return write_packed(encoded, new_scratch_path(spark, "packed"), seq_format)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth vector by quantised inner product."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train a rule ensemble on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~held_out(F.col("doc_id"))))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
