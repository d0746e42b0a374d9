"""Exact maximum inner product search over sharded M-trees.

Vectors are partitioned into shards of bounded size, with one tree per shard. The index is a regular
table of pages, so it can be saved and reused. Each block of queries is run against every tree, and
the per-shard top-k results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.batches import Batches, list_lengths, to_arrays
from airledger.llm.mtree import (
    PAGE_SCHEMA,
    TopKSearch,
    build_tree,
    pages_from_table,
    pages_to_table,
)
from airledger.llm.scratch import materialise

# Below this squared norm, the inner product of two vectors fits in a bigint.
_MAX_SQUARED_NORM = 9.2e18

_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "vec_id", "score"), pa.int64())
)


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``embedding`` as floor(scale * component), returning ``vec_id`` and ``vector``.

    Drops rows with a null id or vector, a null or non-finite component, or components large enough
    to overflow a 64-bit score.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, page_size: int = 128, shard_values: int = 2**21
) -> DataFrame:
    """Build M-trees over the output of ``quantise`` and return their pages with a ``shard`` id.

    Each shard holds about ``shard_values`` vector components. Round-robin partitioning spreads
    duplicate vectors across all shards.
    """
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(_required_block_count(vectors, shard_values), parallelism)

    def build_shard(batches: Batches) -> Batches:
        if batches := list(batches):
            table = pa.Table.from_batches(batches).sort_by("vec_id")
            matrix = _to_matrix(table["vector"], list_lengths(table["vector"]).max())
            pages = pages_to_table(
                build_tree(table["vec_id"].to_numpy(), matrix, page_size)
            )
            shard_ids = pa.repeat(table["shard"][0], pages.num_rows)
            yield from pages.add_column(0, "shard", shard_ids).to_batches()

    sharded_df = vectors.select("vec_id", "vector").repartition(num_shards)
    sharded_df = sharded_df.withColumn("shard", F.spark_partition_id())
    return materialise(
        sharded_df.mapInArrow(build_shard, f"shard int, {PAGE_SCHEMA}"), "mtree"
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, block_values: int = 2**18
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id, rank, vec_id, score``.

    Queries use the output schema of ``quantise``. Ties are broken by ascending ``vec_id``, and rows
    with the query's own id are excluded. Shorter vectors are zero-padded. Duplicate indexed rows
    remain separate candidates, while duplicate queries are removed. Different queries with the same
    id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    queries = materialise(queries.select("vec_id", "vector").distinct(), "queries")
    num_blocks = _required_block_count(queries, block_values)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    block_id = F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))
    replicated_queries = queries.withColumn("block", block_id).withColumn(
        "shard", _explode_range(num_shards)
    )
    replicated_index = index.withColumn("block", _explode_range(num_blocks))

    def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (pages.num_rows and query_block.num_rows):
            return _CANDIDATE_SCHEMA.empty_table()
        tree = pages_from_table(pages)
        query_ids = query_block["vec_id"].to_numpy()
        matrix = _to_matrix(query_block["vector"], tree[0].points.shape[1] - 1)
        top_k = TopKSearch(tree, query_ids, matrix, k)
        is_hit = top_k.found()
        hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
        return pa.table(
            [hit_query_ids, top_k.ids[is_hit], top_k.scores[is_hit]],
            schema=_CANDIDATE_SCHEMA,
        )

    cogrouped = replicated_index.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _required_block_count(vectors: DataFrame, values_per_block: int) -> int:
    num_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return num_rows * ((width or 0) + 1) // values_per_block + 1


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, to_arrays(vectors)):
        row[: len(vector)] = vector[:width]
    return matrix
