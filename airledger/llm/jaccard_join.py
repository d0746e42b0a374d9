"""Exact Jaccard self-join on word shingles, and near-duplicate clustering based on it.

Identical texts are deduplicated first. Each distinct text gets PartEnum signatures, which have no
false negatives, and keeps only its rarest ones. Texts sharing a signature form a bucket, and
buckets with the same minimum ``set_id`` form a candidate group (``hood``), so a text is shuffled to
a few groups instead of hundreds of buckets. Pairs exist only within tasks, in size-bounded tiles.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import Batches, to_arrays, to_lists
from airledger.llm.documents import (
    select_id_and_text,
    document_join_condition,
    text_hash,
)
from airledger.llm.partenum import PartEnum, shingle_set, find_similar_sets
from airledger.llm.scratch import Store, materialise, working_tables
from airledger.operators.graph import connected_components
from airledger.session import temporary_settings

# Added to each set's shingle count to give its weight. This also bounds the number of sets per tile.
_PER_SET_OVERHEAD = 200

# A task's signature count table is about 20 times the size of the stored texts it reads.
_COUNTING_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


def similarity_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shingles_per_block: int = 1_000_000,
) -> DataFrame:
    """Label each row with ``n_shingles`` and ``component_id``, its connected component's lowest id.

    ``shingle_set`` converts each text to its distinct shingles of ``width`` words. Two texts share
    an edge if their Jaccard similarity is at least ``threshold``. Texts that are null or have no
    words have no edges. ``is_keeper`` flags one representative document per component, the one
    with the lowest id.

    Each row is evaluated on its own text, even if other rows share its ``doc_id``. Null ids can
    have edges but never label a component, so ``component_id`` is null if no member has an id.
    """
    min_similarity = _validate_and_convert_threshold(width, threshold)
    with working_tables(docs.sparkSession, "components") as store:
        texts = store(_deduplicate_texts(docs, width))
        members = store(_build_candidate_groups(texts, width, min_similarity, store))
        sets = store(_build_shingle_sets(members, texts, width))
        find_edges = partial(
            _compare, sets=sets, threshold=min_similarity, spanning=True
        )

        edges = store(
            find_edges(_assign_overlapping_blocks(members, shingles_per_block, store))
        )
        labels = store(connected_components(edges))
        flagged_members = store(
            _flag_outside_largest_component(members, labels, shingles_per_block, store)
        )
        if not flagged_members.filter("is_stray").isEmpty():
            candidates = store(
                _prune_unmatchable_members(flagged_members, sets, min_similarity, store)
            )
            residual_edges = store(
                find_edges(_build_residual_tiles(candidates, shingles_per_block, store))
            )
            labels = store(connected_components(edges.union(residual_edges)))
        return materialise(_label_documents(docs, texts, labels, store), "components")


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shingles_per_block: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every similar pair of distinct texts.

    Each text is identified by the lowest id among its exact duplicates. Output is quadratic in
    near-duplicate cluster size, unlike ``similarity_components``, where similarity is defined.
    """
    min_similarity = _validate_and_convert_threshold(width, threshold)
    with working_tables(docs.sparkSession, "pairs") as store:
        texts = store(_deduplicate_texts(docs, width))
        members = store(_build_candidate_groups(texts, width, min_similarity, store))
        tiles = _build_residual_tiles(
            members.withColumn("is_stray", F.lit(True)), shingles_per_block, store
        )
        edges = _compare(
            tiles,
            store(_build_shingle_sets(members, texts, width)),
            min_similarity,
            spanning=False,
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        pairs = edges.select(*endpoints, "jaccard").distinct()
        for side in "ab":
            pairs = pairs.join(
                texts.select("set_id", "first_id").toDF(side, f"id_{side}"), side
            )
        ids = F.sort_array(F.array("id_a", "id_b"))
        pairs = pairs.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard"
        )
        return materialise(pairs, "pairs")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one representative row, with all its columns, per ``similarity_components`` cluster."""
    components = similarity_components(docs, width, threshold)
    canonical = components.filter("is_keeper").select("doc_id", "text_hash").distinct()
    # Group by the same keys as the null-safe join, so the texts are shuffled only once.
    join_keys = (
        F.coalesce(canonical["doc_id"], F.lit(0)),
        canonical["doc_id"].isNull(),
        canonical["text_hash"],
    )
    grouped = docs.join(canonical, document_join_condition(docs, canonical)).groupBy(
        *join_keys
    )
    return grouped.agg(F.first(F.struct(docs["*"])).alias("document")).select(
        "document.*"
    )


def _validate_and_convert_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be 1 or more, and threshold above 0 and at most 1")
    return Fraction(str(threshold))


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _deduplicate_texts(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct text, with a ``set_id`` that is stable once materialised."""

    @F.arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            (len(shingle_set(text.as_py(), width)) for text in texts), pa.int64()
        )

    texts = select_id_and_text(docs).groupBy(F.col("text").cast("binary").alias("text"))
    return texts.agg(F.min("doc_id").alias("first_id")).select(
        F.monotonically_increasing_id().alias("set_id"),
        _text_digest(),
        count_shingles("text").alias("n_shingles"),
        "first_id",
        "text",
    )


def _build_candidate_groups(
    texts: DataFrame, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Return (``hood``, ``set_id``, ``weight``) rows such that similar sets share a group."""
    # Signatures are larger than the texts, so compute them twice instead of materialising them.
    band_signatures = texts.select("set_id", "text").mapInArrow(
        partial(_compute_signatures, width=width, threshold=threshold),
        "set_id bigint, band int, spare int, signatures array<bigint>",
    )
    signatures = band_signatures.select(
        "set_id", "band", "spare", F.explode("signatures").alias("value")
    )
    buckets = signatures.groupBy("value").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("hood")
    )
    with temporary_settings(texts.sparkSession, _COUNTING_CONF):
        buckets = store(buckets.filter("holders > 1"))

    # Prefix filtering: both sets of a similar pair retain their rarest shared signature.
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("holders"), "value"
    )
    shared = signatures.join(buckets.hint("shuffle_hash"), "value")
    prefixes = shared.withColumn("rank", F.row_number().over(frequency_window)).filter(
        "rank > spare"
    )
    members = store(prefixes.select("hood", "set_id").distinct())

    multi_member_groups = store(members.groupBy("hood").count().filter("count > 1"))
    weights = texts.select(
        "set_id", (F.col("n_shingles") + _PER_SET_OVERHEAD).alias("weight")
    )
    return members.join(multi_member_groups, "hood", "semi").join(weights, "set_id")


def _compute_signatures(batches: Batches, width: int, threshold: Fraction) -> Batches:
    scheme = PartEnum(threshold)
    for batch in batches:
        rows = [
            (set_id, *signatures)
            for set_id, text in zip(batch["set_id"].to_pylist(), batch["text"])
            for signatures in scheme.signatures(shingle_set(text.as_py(), width))
        ]
        if rows:
            set_ids, bands, spare_counts, values = zip(*rows)
            yield pa.record_batch(
                {
                    "set_id": pa.array(set_ids, pa.int64()),
                    "band": pa.array(bands, pa.int32()),
                    "spare": pa.array(spare_counts, pa.int32()),
                    "signatures": to_lists(values, np.int64),
                }
            )


def _build_shingle_sets(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_lists([shingle_set(text.as_py(), width) for text in texts], np.int64)

    candidate_texts = texts.join(members, "set_id", "semi")
    return candidate_texts.select("set_id", compute_shingles("text").alias("shingles"))


def _required_block_count(weight: Column, shingles_per_block: int) -> Column:
    return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / shingles_per_block)


def _assign_overlapping_blocks(
    members: DataFrame, shingles_per_block: int, store: Store
) -> DataFrame:
    """Assign sets to tiles: one for a small group, or two hash-selected blocks in a large group.

    The overlap lets edges within blocks connect a whole near-duplicate cluster, at a cost linear
    in its size.
    """
    num_blocks = _required_block_count(F.col("weight"), shingles_per_block).alias(
        "blocks"
    )
    with_block_counts = members.join(
        store(members.groupBy("hood").agg(num_blocks)), "hood"
    )
    block_ids = (
        F.pmod(F.xxhash64("hood", "set_id", F.lit(salt)), F.col("blocks"))
        for salt in range(2)
    )
    tile = F.explode(F.array_distinct(F.array(*block_ids)))
    return with_block_counts.select("hood", tile.alias("tile"), "set_id")


def _flag_outside_largest_component(
    members: DataFrame, labels: DataFrame, shingles_per_block: int, store: Store
) -> DataFrame:
    """Return the members of multi-block candidate groups, with an ``is_stray`` flag.

    Flagged (residual) members are outside the group's largest component. Only they can lack edges.
    """
    labelled = members.join(
        labels.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    component_weights = labelled.groupBy("hood", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("hood").agg(
        F.max_by("component", "weight").alias("main"), F.sum("weight").alias("total")
    )
    large_groups = labelled.join(
        store(group_stats.filter(F.col("total") > shingles_per_block)), "hood"
    )
    return large_groups.select(
        *members.columns, (F.col("component") != F.col("main")).alias("is_stray")
    )


def _prune_unmatchable_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Keep members whose Jaccard upper bound, given their group's set sizes, meets the threshold.

    A shingle unique to one member cannot be in any intersection. Texts that only share a template
    are therefore pruned by counting, however many there are, and are never compared pairwise.
    """
    shingles = sets.join(members, "set_id", "semi").select(
        "set_id", F.explode("shingles")
    )
    frequencies = shingles.groupBy("col").agg(
        F.count("*").alias("n"), F.min("set_id").alias("set_id")
    )
    unique_counts = (
        frequencies.filter("n = 1").groupBy("set_id").agg(F.count("*").alias("private"))
    )
    set_size = F.col("weight") - _PER_SET_OVERHEAD
    min_sizes = store(members.groupBy("hood").agg(F.min(set_size).alias("smallest")))

    member_stats = (
        members.join(min_sizes, "hood")
        .join(unique_counts, "set_id", "left")
        .fillna(0, ["private"])
    )
    max_overlap = set_size - F.col("private")
    union_size = F.col("private") + F.greatest(max_overlap, "smallest")
    return member_stats.filter(max_overlap / union_size >= float(threshold)).select(
        *members.columns
    )


def _build_residual_tiles(
    members: DataFrame, shingles_per_block: int, store: Store
) -> DataFrame:
    """Build two-block tiles that pair each ``is_stray`` member with every member of its group."""
    is_residual = F.col("is_stray")
    weight = F.col("weight")
    block_counts = members.groupBy("hood").agg(
        _required_block_count(F.when(is_residual, weight), shingles_per_block).alias(
            "stray_blocks"
        ),
        _required_block_count(F.when(~is_residual, weight), shingles_per_block).alias(
            "other_blocks"
        ),
    )
    num_residual = F.col("stray_blocks")
    num_other = F.col("other_blocks")
    set_hash = F.xxhash64("set_id")
    block_id = F.when(is_residual, F.pmod(set_hash, num_residual)).otherwise(
        num_residual + F.pmod(set_hash, num_other)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_residual, num_residual + num_other).otherwise(num_residual) - 1,
    )
    block_pairs = members.join(
        store(block_counts.filter(num_residual > 0)), "hood"
    ).select(
        "hood",
        "set_id",
        block_id.alias("own"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile = F.shiftleft(F.least("own", "partner"), 32) + F.greatest("own", "partner")
    return block_pairs.select("hood", tile.alias("tile"), "set_id")


def _compare(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return the similarity edges (``a``, ``b``) found within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = list(
            find_similar_sets(to_arrays(tile["shingles"]), threshold, spanning)
        )
        endpoints = np.array([edge[:2] for edge in edges], int).reshape(-1, 2)
        a, b = tile["set_id"].to_numpy()[endpoints].T
        return pa.table(
            {"a": a, "b": b, "jaccard": np.array([edge[2] for edge in edges], float)}
        )

    sets_by_tile = tiles.join(sets, "set_id").groupBy("hood", "tile")
    return sets_by_tile.applyInArrow(
        find_tile_edges, "a bigint, b bigint, jaccard double"
    )


def _label_documents(
    docs: DataFrame, texts: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    labelled = texts.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    nulls_last_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    canonical = store(
        labelled.groupBy("component").agg(F.min(nulls_last_key).alias("keeper"))
    )
    labelled = labelled.join(canonical, "component").select(
        "digest", "n_shingles", "keeper"
    )

    rows = select_id_and_text(docs)
    rows = rows.select("doc_id", text_hash(rows).alias("text_hash"), _text_digest())
    doc_id = F.col("doc_id")
    is_empty = F.col("n_shingles") == 0
    component_id = F.when(is_empty, doc_id).otherwise(F.col("keeper.first_id"))
    is_canonical = doc_id.eqNullSafe(component_id) & (
        F.col("digest") == F.col("keeper.digest")
    )
    return rows.join(labelled, "digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("is_keeper"),
        "text_hash",
    )
