"""Latent semantic analysis: a distributed randomised SVD of the TF-IDF matrix of all passages.

The matrix A has one unit-norm row per passage and is never materialised. Following Halko,
Martinsson and Tropp (2011), it is multiplied by a few random directions R and projected onto the
span of A R. Both steps derive from A'A R, which is a sum over passages: each task computes a
partial sum, and only a fixed-size terms-by-directions matrix is collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import Batches, returning_memory
from airledger.llm.passages import (
    PADDING_TERM,
    NUM_TERMS,
    Passages,
    rebatch_by_passage_count,
)
from airledger.llm.scratch import SMALL_BATCH_CONF
from airledger.session import temporary_settings

# Adds the contribution of a batch of passages to a running total, in place.
PassageAccumulator = Callable[[Passages, np.ndarray], None]

_OVERSAMPLING = 8

# Overlapping passages of a single text share a direction, which should not be damped as common.
_UNDAMPED_PASSAGES = 4

# Per-task arrays are sliced and summed in a two-level tree aggregation, first by group of tasks.
_NUM_SLICES = 32
_TASKS_PER_REDUCER = 256

# Eigenvalues below this fraction of the largest one are treated as rounding noise.
_EIGENVALUE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf`` weights, with the leading singular values and right singular ``vectors``.

    ``ceiling`` is the singular value a few identical passages in the smallest table would have.
    """

    idf: np.ndarray
    singular_values: np.ndarray
    vectors: np.ndarray
    ceiling: float

    def folding(self) -> np.ndarray:
        """Return the fold-in matrix that projects a passage's term counts into the latent space.

        Directions that many passages share, such as their language, are damped to ``ceiling``.
        """
        return (
            self.idf[:, None]
            * self.vectors
            * np.minimum(self.ceiling / self.singular_values, 1)
        )


def fit_latent_space(
    tables: list[DataFrame], rank: int = 120, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Fit a latent space to all passages in ``tables``, each with ``word_hashes`` as ``words``.

    Tables are weighted equally regardless of size, so a small query table gets its own directions
    alongside a large corpus. Document frequencies take one pass over the tables and the SVD takes
    another. Each power iteration refines the singular vectors at the cost of one more pass. The
    space has fewer than ``rank`` dimensions if the passages span fewer.
    """
    counts = [
        _sum_over_passages(
            texts, _count_document_frequencies, np.zeros(NUM_TERMS + 1, int)
        )
        for texts in tables
    ]
    doc_freqs = sum(counts)
    sizes = [max(int(count[PADDING_TERM]), 1) for count in counts]
    # Use add-one smoothing, since a few passages give a poor estimate of a term's rarity.
    idf = np.log((doc_freqs[PADDING_TERM] + NUM_TERMS) / (doc_freqs + 1)).astype(
        np.float32
    )
    idf[PADDING_TERM] = 0

    def multiply_by_gram(directions: np.ndarray) -> np.ndarray:
        directions_bc = tables[0].sparkSession.sparkContext.broadcast(
            idf[:, None] * directions
        )

        def accumulate(passages: Passages, total: np.ndarray) -> None:
            sketch = passages.times(directions_bc.value)
            sketch /= passages.squared_norms(idf)[:, None]
            passages.add_transposed_times(sketch, total)

        totals = (_sum_over_passages(texts, accumulate, directions) for texts in tables)
        product = sum(total / size for total, size in zip(totals, sizes))
        directions_bc.destroy()
        return idf[:, None] * product

    shape = NUM_TERMS + 1, rank + _OVERSAMPLING
    directions = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(power_iterations):
        directions, _ = np.linalg.qr(multiply_by_gram(directions))
    product = multiply_by_gram(directions)

    eigenvalues, eigenvectors = _leading_eigenpairs(directions.T @ product)
    projected = product @ (eigenvectors / np.sqrt(eigenvalues))
    eigenvalues, eigenvectors = _leading_eigenpairs(projected.T @ projected)
    singular_values = np.sqrt(eigenvalues[:rank])
    vectors = projected @ (eigenvectors[:, :rank] / singular_values)
    return LatentSpace(
        idf, singular_values, vectors, (_UNDAMPED_PASSAGES / min(sizes)) ** 0.5
    )


def _count_document_frequencies(passages: Passages, total: np.ndarray) -> None:
    """Add per-term passage counts to ``total``, with the overall count at ``PADDING_TERM``."""
    counts = passages.term_frequencies()
    counts[PADDING_TERM] = len(passages)
    total += counts


def _leading_eigenpairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negligible eigenvalues in descending order, with their eigenvectors."""
    values, vectors = np.linalg.eigh(gram)
    indices = np.flatnonzero(values > _EIGENVALUE_TOLERANCE * values.max(initial=0))[
        ::-1
    ]
    return values[indices], vectors[:, indices]


def _sum_over_passages(
    texts: DataFrame, add_share: PassageAccumulator, template: np.ndarray
) -> np.ndarray:
    """Sum all passages' contributions into an array with the shape and dtype of ``template``."""
    schema = "slab int, team int, part binary"
    merge = partial(_merge_partial_sums, dtype=template.dtype)
    sum_partition = partial(
        _compute_partial_sums,
        add_share=add_share,
        shape=template.shape,
        dtype=template.dtype,
    )
    sums = texts.select("words").mapInArrow(sum_partition, schema)
    for reducer_id in (F.col("team"), F.lit(0)):
        sums = (
            sums.withColumn("team", reducer_id)
            .repartition("slab", "team")
            .mapInArrow(merge, schema)
        )
    with temporary_settings(texts.sparkSession, SMALL_BATCH_CONF):
        slices = sums.toArrow().sort_by("slab")["part"].to_pylist()
    if not slices:
        return np.zeros_like(template)
    return np.frombuffer(b"".join(slices), template.dtype).reshape(template.shape)


@returning_memory
def _compute_partial_sums(
    batches: Batches,
    add_share: PassageAccumulator,
    shape: tuple[int, ...],
    dtype: np.dtype,
) -> Batches:
    total = np.zeros(shape, dtype)
    for passages in filter(
        len, (Passages(batch["words"]) for batch in rebatch_by_passage_count(batches))
    ):
        add_share(passages, total)
    if total.any():
        reducer_id = TaskContext.get().partitionId() // _TASKS_PER_REDUCER
        for slice_id, partial_sum in enumerate(np.array_split(total, _NUM_SLICES)):
            yield _build_partial_sum_row(slice_id, reducer_id, partial_sum)


def _merge_partial_sums(batches: Batches, dtype: np.dtype) -> Batches:
    sums = {}
    for batch in batches:
        for slice_id, reducer_id, partial_sum in zip(*batch.columns):
            key = slice_id.as_py(), reducer_id.as_py()
            sums[key] = sums.get(key, 0) + np.frombuffer(partial_sum.as_buffer(), dtype)
    for (slice_id, reducer_id), partial_sum in sums.items():
        yield _build_partial_sum_row(slice_id, reducer_id, partial_sum)


def _build_partial_sum_row(
    slice_id: int, reducer_id: int, partial_sum: np.ndarray
) -> pa.RecordBatch:
    keys = {
        "slab": pa.array([slice_id], pa.int32()),
        "team": pa.array([reducer_id], pa.int32()),
    }
    return pa.record_batch({**keys, "part": [partial_sum.tobytes()]})
