"""Detect copied or paraphrased benchmark items in a corpus.

The corpus and benchmark are split into overlapping passages and embedded in a shared latent space.
When a document passage is similar to an item passage, its context window is verified against the
whole item, using the longest common subsequence (LCS) and a check for the item's answer.

Latent search is unreliable for short matches, and for all matches once the benchmark is too large
for the rank. Two exact lookups therefore supply further candidates: one for every excerpt-length
n-gram, and one for an item's rarest words, some of which any copy or paraphrase must contain.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.batches import (
    Batches,
    binary_to_int_lists,
    release_unused_memory,
    returning_memory,
    to_arrays,
)
from airledger.llm.clues import NgramFilter, NgramIndex
from airledger.llm.documents import (
    select_id_and_text,
    document_join_condition,
    text_hash,
)
from airledger.llm.latent import fit_latent_space
from airledger.llm.passages import (
    STRIDE,
    Passages,
    rebatch_by_passage_count,
    hashes_to_term_ids,
    word_hashes,
)
from airledger.llm.scratch import materialise, working_tables

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "kind": pa.string(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
        "text_hash": pa.int64(),
    }
)

_MATCH_SORT_KEY = itemgetter("lcs_share", "answer_found", "cosine")

# Maximum length of a paraphrase relative to the item.
_MAX_SPAN_RATIO = 1.5

# An item with no answer counts as answered if more than half of its N rarest words are present.
_KEY_NGRAM_SIZE = 5

# Index enough of an item's rarest words that any match must contain this many, or this fraction of
# the required overlap. Both settings only trade lookup cost against verification cost.
_FILTER_NGRAM_SIZE = 4
_FILTER_MIN_OVERLAP = 0.2

_COSINES_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a document span to an item. Shares are fractions of the item's words.

    A passage is a candidate if its cosine similarity to an item passage reaches ``min_cosine`` and
    its projection onto that passage's vector reaches ``min_coverage`` of the vector's norm, which
    excludes chance single-word overlaps. Exact lookup hits are candidates regardless of cosine.

    A match is a ``copy`` if the LCS reaches ``copy_share``, or a ``paraphrase`` if it reaches
    ``paraphrase_share`` and the answer is present. Both require ``min_words`` words, or all words
    of a shorter item. Otherwise, ``excerpt_words`` consecutive shared words make an ``excerpt``.
    """

    min_cosine: float = 0.4
    min_coverage: float = 0.25
    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    answer_column: str | None = None,
    rank: int = 120,
    words_per_block: int = 500_000,
) -> DataFrame:
    """Return one row per matching (document, item) pair, with the scores of its best match.

    ``benchmark`` has ``item_id``, ``text`` and an optional answer column. An answer is found if its
    words appear consecutively near the match. Items are broadcast in blocks of about
    ``words_per_block`` words, and each block is matched against every passage of every document.

    Texts that are null or have no words never match, on either side. Null ids are passed through.
    Duplicate items are deduplicated, while duplicate document rows each get their own matches.
    """
    spark = docs.sparkSession
    word_hashes_udf = F.arrow_udf(word_hashes, "binary")
    texts = select_id_and_text(docs)
    answer = benchmark[answer_column] if answer_column else F.lit("")
    items = benchmark.select(
        benchmark["item_id"].cast("bigint").alias("item_id"),
        word_hashes_udf(benchmark["text"]).alias("words"),
        word_hashes_udf(answer.cast("string")).alias("answer"),
    )
    with working_tables(spark, "decontamination") as store:
        items = store(items.distinct())
        corpus = texts.select("doc_id", text_hash(texts), word_hashes_udf("text"))
        corpus = store(corpus.toDF("doc_id", "text_hash", "words"))
        latent_space = fit_latent_space([corpus, items], rank)
        folding = spark.sparkContext.broadcast(latent_space.folding())
        release_unused_memory()

        search = partial(
            _find_matches, folding=folding, idf=latent_space.idf, criteria=criteria
        )
        block_matches = []
        for block in _broadcast_item_blocks(items, words_per_block):
            matches = corpus.mapInArrow(
                partial(search, items=block), from_arrow_schema(_MATCH_SCHEMA)
            )
            block_matches.append(materialise(matches, "matches"))
        folding.destroy()
    return reduce(DataFrame.union, block_matches)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches when given the same arguments."""
    matches = find_contamination(docs, benchmark, **kwargs)
    return docs.join(matches, document_join_condition(docs, matches), "anti")


class BenchmarkItem:
    """A benchmark item preprocessed for repeated comparison with document spans."""

    def __init__(
        self, words: Sequence[int], answer: Sequence[int], idf: np.ndarray
    ) -> None:
        self.words = list(words)
        self.answer = tuple(answer)
        self._places: dict[int, int] = {}
        for position, word in enumerate(self.words):
            self._places[word] = self._places.get(word, 0) | 1 << position
        self._rarest_first = np.argsort(
            -idf[hashes_to_term_ids(np.array(words, int))], kind="stable"
        )
        self._key_words = set(
            sorted(self._places, key=lambda w: -idf[hashes_to_term_ids(w)])[
                :_KEY_NGRAM_SIZE
            ]
        )

    def rare_words(
        self, criteria: MatchCriteria
    ) -> Iterator[tuple[list[int], int, int]]:
        """Yield rare-word filters as (word positions, minimum hits, span) tuples.

        Every copy or paraphrase passes at least one filter. A match missing at most m words must
        contain at least k of any m + k, and the rarest words seldom co-occur by chance.
        """
        num_words = len(self.words)
        span = int(_MAX_SPAN_RATIO * len(self.words))
        copy_overlap, paraphrase_overlap = (
            min(max(int(share * num_words), criteria.min_words, 1), num_words)
            for share in (criteria.copy_share, criteria.paraphrase_share)
        )
        min_overlap = (
            min(copy_overlap, paraphrase_overlap) if self.answer else copy_overlap
        )
        min_hits = min(
            max(_FILTER_NGRAM_SIZE, int(_FILTER_MIN_OVERLAP * min_overlap)), min_overlap
        )
        yield self._rarest_first[
            : num_words - min_overlap + min_hits
        ].tolist(), min_hits, span
        if paraphrase_overlap < min_overlap:
            positions = [
                position
                for position, word in enumerate(self.words)
                if word in self._key_words
            ]
            yield positions, len(self._key_words) // 2 + 1, span + 4 * STRIDE

    def common_subsequence(self, words: Sequence[int]) -> int:
        """Return the LCS length, computed with Hyyrö's bit-parallel algorithm (2004)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return len(self.words) - unmatched.bit_count()

    def is_answered_by(self, words: Sequence[int]) -> bool:
        if self.answer:
            return self.answer in _extract_ngrams(words, len(self.answer))
        return 2 * len(self._key_words.intersection(words)) > len(self._key_words)

    def surroundings(self, start_in_text: int, start_in_item: int) -> slice:
        """Return the text window that may hold the item and answer, given two aligned passages."""
        before = int(_MAX_SPAN_RATIO * start_in_item) + len(self.answer) + 2 * STRIDE
        after = (
            int(_MAX_SPAN_RATIO * (len(self.words) - start_in_item))
            + len(self.answer)
            + 2 * STRIDE
        )
        return slice(max(start_in_text - before, 0), start_in_text + after)

    def evidence_in(self, words: Sequence[int], criteria: MatchCriteria) -> dict | None:
        """Return ``kind``, ``lcs_share`` and ``answer_found``, or None if there is no match."""
        lcs_length = self.common_subsequence(words)
        if lcs_length < min(criteria.min_words, len(self.words)):
            return None
        lcs_share = lcs_length / len(self.words)
        answer_found = self.is_answered_by(words)
        if lcs_share >= criteria.copy_share:
            kind = "copy"
        elif lcs_share >= criteria.paraphrase_share and answer_found:
            kind = "paraphrase"
        elif _extract_ngrams(self.words, criteria.excerpt_words) & _extract_ngrams(
            words, criteria.excerpt_words
        ):
            kind = "excerpt"
        else:
            return None
        return {"kind": kind, "lcs_share": lcs_share, "answer_found": answer_found}


def _extract_ngrams(words: Sequence[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))


def _broadcast_item_blocks(
    items: DataFrame, words_per_block: int
) -> Iterator[Broadcast]:
    """Yield item blocks as broadcast Arrow tables, destroying each when the next is requested."""
    total_words = (
        items.selectExpr("sum(length(words || answer) DIV 4 + 1)").first()[0] or 0
    )
    num_blocks = total_words // words_per_block + 1
    for block_id in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        )
        block = items.sparkSession.sparkContext.broadcast(block_items.toArrow())
        yield block
        block.destroy()


@returning_memory
def _find_matches(
    batches: Batches,
    items: Broadcast,
    folding: Broadcast,
    idf: np.ndarray,
    criteria: MatchCriteria,
) -> Batches:
    item_ids = items.value["item_id"].to_pylist()
    words = binary_to_int_lists(items.value["words"])
    answers = binary_to_int_lists(items.value["answer"])
    benchmark_items = [
        BenchmarkItem(*fields, idf)
        for fields in zip(words.to_pylist(), answers.to_pylist())
    ]
    queries = Passages(words)
    query_vectors = queries.times(folding.value)
    indexes = _build_ngram_indexes(words, benchmark_items, criteria)

    for batch in rebatch_by_passage_count(batches):
        passages, texts, best_matches = (
            Passages(batch["words"]),
            to_arrays(batch["words"]),
            {},
        )
        passage_vectors = passages.times(folding.value)
        ngram_candidates = (
            (passages.holding(doc_idx, doc_pos), queries.holding(item_idx, item_pos))
            for index in indexes
            for doc_idx, doc_pos, item_idx, item_pos in index.find(batch["words"])
        )
        for passage_idx, query_idx, cosine in chain(
            _find_candidate_pairs(passage_vectors, query_vectors, criteria),
            _with_cosines(ngram_candidates, passage_vectors, query_vectors),
        ):
            pair = doc_idx, item_idx = (
                passages.text[passage_idx],
                queries.text[query_idx],
            )
            window = benchmark_items[item_idx].surroundings(
                passages.start[passage_idx], queries.start[query_idx]
            )
            evidence = benchmark_items[item_idx].evidence_in(
                texts[doc_idx][window].tolist(), criteria
            )
            if evidence:
                match = {
                    name: batch[name][doc_idx].as_py()
                    for name in ("doc_id", "text_hash")
                }
                match |= {"item_id": item_ids[item_idx], "cosine": cosine, **evidence}
                best_matches[pair] = max(
                    best_matches.get(pair, match), match, key=_MATCH_SORT_KEY
                )
        yield pa.RecordBatch.from_pylist(list(best_matches.values()), _MATCH_SCHEMA)


def _build_ngram_indexes(
    words: pa.ListArray, items: list[BenchmarkItem], criteria: MatchCriteria
) -> list[NgramIndex]:
    """Build an n-gram index for excerpts and a rare-word index for copies and paraphrases."""
    excerpt_filters, rare_word_filters = [], []
    for item_idx, item in enumerate(items):
        excerpt_filters.append(
            NgramFilter(item_idx, range(len(item.words) - criteria.excerpt_words + 1))
        )
        rare_word_filters += (
            NgramFilter(item_idx, *params) for params in item.rare_words(criteria)
        )
    return [
        NgramIndex(words, excerpt_filters, criteria.excerpt_words),
        NgramIndex(words, rare_word_filters, 1),
    ]


def _with_cosines(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
    passages: np.ndarray,
    queries: np.ndarray,
) -> Iterator[tuple[int, int, float]]:
    """Yield (passage index, query index, cosine similarity) for the given pairs."""
    chunk_size = max(_COSINES_PER_CHUNK // max(queries.shape[1], 1), 1)
    for passage_idx, query_idx in pairs:
        pair_keys = np.unique(passage_idx * len(queries) + query_idx)
        for start in range(0, len(pair_keys), chunk_size):
            passage_idx, query_idx = np.divmod(
                pair_keys[start : start + chunk_size], len(queries)
            )
            (left, _), (right, _) = _normalise_rows(
                passages[passage_idx]
            ), _normalise_rows(queries[query_idx])
            cosine = np.einsum("ij,ij->i", left, right)
            yield from zip(passage_idx.tolist(), query_idx.tolist(), cosine.tolist())


def _find_candidate_pairs(
    passages: np.ndarray, queries: np.ndarray, criteria: MatchCriteria
) -> Iterator[tuple[int, int, float]]:
    """Yield (passage index, query index, cosine) where cosine and coverage meet the thresholds."""
    (passages, passage_norms), (queries, query_norms) = _normalise_rows(
        passages
    ), _normalise_rows(queries)
    chunk_size = max(_COSINES_PER_CHUNK // max(len(queries), 1), 1)
    for start in range(0, len(passages), chunk_size):
        cosines = (passages[start : start + chunk_size] @ queries.T).ravel()
        hits = np.flatnonzero(cosines >= criteria.min_cosine)
        passage_idx = start + hits // len(queries)
        query_idx = hits % len(queries)
        cosine = cosines[hits]
        is_covered = (
            cosine * passage_norms[passage_idx]
            >= criteria.min_coverage * query_norms[query_idx]
        )
        yield from zip(
            passage_idx[is_covered].tolist(),
            query_idx[is_covered].tolist(),
            cosine[is_covered].tolist(),
        )


def _normalise_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their original norms."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, np.finfo(np.float32).tiny)[:, None], norms
