"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is written to Parquet and reloaded, so a downstream failure never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import bpe
from airledger.llm.decontamination import drop_contaminated
from airledger.llm.documents import read_corpus_table
from airledger.llm.jaccard_join import drop_near_duplicates
from airledger.llm.line_dedup import drop_common_lines
from airledger.llm.quality import drop_low_quality
from airledger.llm.queries import QUALITY_THRESHOLD, WORD_VOCABULARY, quality_model
from airledger.llm.scratch import materialise, working_tables, write_and_reload
from airledger.llm.vocabulary import load_vocabulary
from airledger.session import build_session
from airledger.sources.folders import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on ``labels``. Null text counts as empty."""
    return drop_low_quality(
        docs, quality_model(spark, docs, data_dir), QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line that appears in ten or more documents.

    This leaves one copy of a heavily duplicated document intact. Documents left with no text are
    dropped, and ``n_chars`` is recomputed. Null and blank inputs pass through unchanged.
    """
    cleaned_df = drop_common_lines(docs, min_documents=10, keep_first=True)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and decoded text. Null text has no tokens."""
    vocabulary = load_vocabulary(WORD_VOCABULARY)
    # Materialize the token IDs so the encoder and decoder do not need concurrent Python workers.
    encoded_df = materialise(bpe.encode(docs, vocabulary), "ids")
    return bpe.decode(encoded_df, vocabulary).withColumnRenamed("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final result.

    The result is written to ``output``, or to the shared scratch space by default.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with working_tables(spark, "corpus") as materialize_stage:
        for _, stage in filter_stages:
            docs = materialize_stage(stage(spark, docs, data_dir))
        return write_and_reload(
            last_stage(spark, docs, data_dir),
            output or new_scratch_path(spark, last_name),
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the new folder for the encoded corpus"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
