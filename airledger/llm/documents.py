"""Helpers for the document schema the operators expect: an integer ``doc_id`` and a ``text``.

Both columns may contain nulls and duplicates. Operators read only these two columns, so the table
may have additional columns with any names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def text_hash(docs: DataFrame) -> Column:
    """Hash the text to distinguish different documents that share a ``doc_id``."""
    return F.xxhash64(text_or_empty(docs))


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build a null-safe condition joining documents to results on ``doc_id`` and ``text_hash``."""
    same_id = docs["doc_id"].eqNullSafe(results["doc_id"])
    return same_id & (text_hash(docs) == results["text_hash"])


def held_out(doc_id: Column) -> Column:
    """Flag documents in the 25% holdout excluded from training. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)
