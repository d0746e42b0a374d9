"""Helpers for building small test corpora. All words and texts are synthetic."""

import itertools
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "embeddings": pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())}),
}

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_WORDS = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=2)]
Random(0).shuffle(_WORDS)
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(10, len(_WORDS) + 10))
)

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document",
    "text_hash",
    "score",
    "words",
    "keep",
    "kept",
    "position",
    "a.b",
)


def words(rng: Random, num_words: int) -> list[str]:
    return rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


def random_prose(rng: Random, num_words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    sampled_words = words(rng, num_words)
    sentences = [
        " ".join(sampled_words[n : n + 10]).capitalize() + "."
        for n in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), num_replacements):
        parts[i] = f"new{rng.randrange(10**6)}"
    return " ".join(parts)


def make_degenerate_rows() -> list[tuple[int | None, str | None]]:
    """Build edge cases: null, empty, blank and very long texts, null IDs, duplicate rows and IDs."""
    rng = Random(99)
    duplicate_row = (9_004, random_prose(rng, 30))
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \t\r\n\n\x0b\x0c"),
        (9_003, random_prose(rng, 40_000)),
        duplicate_row,
        duplicate_row,
        (9_004, random_prose(rng, 30)),
        (None, random_prose(rng, 30)),
        (None, None),
        (-(2**63), "ÄÖÜ ΟΔΟΣ İstanbul é   \x85\x1c\0 漢字かな 🙂 it's 12.5%"),
        (2**63 - 1, "x" * 20_000),
    ]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows], TABLE_SCHEMAS[name]
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with `CONFLICTING_COLUMNS` added, coalesced to two partitions."""
    extra_columns = (F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return make_df(spark, "documents", rows).select("*", *extra_columns).coalesce(2)


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all four tables as Parquet, empty unless provided, and return the directory path."""
    for name in TABLE_SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_preserves_columns(output_df: DataFrame, input_df: DataFrame) -> None:
    assert output_df.dtypes == input_df.dtypes
    assert output_df.first()[-len(CONFLICTING_COLUMNS) :] == tuple(
        f"own {name}" for name in CONFLICTING_COLUMNS
    )
