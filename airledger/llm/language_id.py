"""Two-stage language identification: predict the family, then the language within it.

Each stage is a vote among one-vs-one linear SVMs on hashed byte n-grams. A classifier for two
related languages is trained on only those two, so its weights focus on the features that
distinguish them. Each classifier is trained in its own task.
"""

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import Batches, to_arrays, to_lists
from airledger.llm.documents import select_id_and_text

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

_MAX_NGRAM_SIZE = 4
_FEATURE_BITS = 15
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(2654435761)
_ASCII_NON_LETTERS_TO_SPACES = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))

# Each classifier takes 128 KB, so this caps the model size at 128 MB.
_MAX_CLASSIFIERS = 1_000

_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# Sigmoid slope that gives a confidence of 0.98 to a text on a classifier's margin boundary.
_CONFIDENCE_SLOPE = 4.0


class OneVsOneGroup(NamedTuple):
    """Class labels and the index of their first classifier. Classifiers are in pair order."""

    rivals: tuple[str, ...]
    first_machine: int

    def pairs(self) -> list[tuple[int, tuple[str, str]]]:
        return list(
            enumerate(itertools.combinations(self.rivals, 2), self.first_machine)
        )

    def winner(self, margins: Sequence[float]) -> tuple[str, float]:
        """Return the label with the most pairwise votes and the confidence of its lowest margin."""
        scores = {label: [] for label in self.rivals}
        for classifier_id, (pos, neg) in self.pairs():
            scores[pos].append(margins[classifier_id])
            scores[neg].append(-margins[classifier_id])
        best = max(
            scores,
            key=lambda label: (sum(m > 0 for m in scores[label]), sum(scores[label])),
        )
        return best, 1 / (
            1 + np.exp(-_CONFIDENCE_SLOPE * min(scores[best], default=np.inf))
        )


@dataclass(frozen=True)
class LanguageModel:
    """Family-level and per-family one-vs-one groups, with one weight column per classifier."""

    families: OneVsOneGroup
    languages: dict[str, OneVsOneGroup]
    weights: np.ndarray


def train_language_model(
    examples: DataFrame,
    examples_per_class: int = 2_000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each classifier uses at most ``examples_per_class`` distinct, untruncated texts per class,
    sampled by hash. A family's quota is split equally among its languages.
    """
    examples = (
        examples.select("lang", "text").filter(F.col("text").rlike(r"\p{L}")).dropna()
    )
    counts = (
        examples.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(_MAX_CLASSIFIERS + 2)
    )
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes_by_family: dict[str, list[str]] = {}
    for code, _ in sorted(counts):
        codes_by_family.setdefault(family_by_code.get(code, code), []).append(code)

    family_group = OneVsOneGroup(tuple(codes_by_family), 0)
    language_groups = {}
    class_pairs = [
        (codes_by_family[pos], codes_by_family[neg])
        for _, (pos, neg) in family_group.pairs()
    ]
    for family, codes in codes_by_family.items():
        language_groups[family] = OneVsOneGroup(tuple(codes), len(class_pairs))
        class_pairs += [
            ([pos], [neg]) for _, (pos, neg) in language_groups[family].pairs()
        ]
    if len(class_pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"over {_MAX_CLASSIFIERS} machines are needed; group the languages better"
        )

    weights = np.zeros((_NUM_FEATURES, len(class_pairs)), np.float32)
    if class_pairs:
        sample = _sample_per_language(examples, counts, examples_per_class)
        fitted = _fit_classifiers(
            sample, class_pairs, examples_per_class, cost
        ).toArrow()
        weights[:, fitted["machine"].to_numpy()] = np.column_stack(
            to_arrays(fitted["weights"])
        )
    return LanguageModel(family_group, language_groups, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``family`` and a ``score`` from 0 to 1 for each row.

    Predictions use the full text and no other column. Texts that are null or contain no letters
    get ``und`` with a score of 0, as do all texts if the model has no languages.
    """
    return select_id_and_text(docs).mapInArrow(
        partial(_predict_languages, model=model),
        "doc_id bigint, lang_pred string, family string, score double",
    )


def _sample_per_language(
    examples: DataFrame, counts: Sequence[tuple[str, int]], sample_size: int
) -> DataFrame:
    """Return each language's lowest-hash texts and their ``rank``, prefiltered to limit shuffle."""
    fractions = [(code, 2 * (sample_size + 50) / count) for code, count in counts]
    fractions = examples.sparkSession.createDataFrame(
        fractions, "lang string, share double"
    )
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    candidates = examples.join(F.broadcast(fractions), "lang").filter(
        sample_key < F.col("share")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    ranked = candidates.select("lang", "text").distinct().withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= sample_size)


def _fit_classifiers(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    examples_per_class: int,
    cost: float,
) -> DataFrame:
    assignments = [
        (code, classifier_id, label, max(examples_per_class // len(codes), 1))
        for classifier_id, class_pair in enumerate(class_pairs)
        for label, codes in zip((1, -1), class_pair)
        for code in codes
    ]
    assignments = sample.sparkSession.createDataFrame(
        assignments, "lang string, machine int, sign int, quota int"
    )
    vectors = sample.mapInArrow(
        _with_features,
        "lang string, rank int, features array<int>, values array<float>",
    )
    training_data = vectors.join(F.broadcast(assignments), "lang").filter(
        "rank <= quota"
    )

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
        vectors = list(zip(to_arrays(rows["features"]), to_arrays(rows["values"])))
        weights = to_lists(
            [fit_linear_svm(vectors, rows["sign"].to_pylist(), cost)], np.float32
        )
        return pa.table({"machine": rows["machine"][:1], "weights": weights})

    by_classifier = training_data.repartition(len(class_pairs), "machine").groupBy(
        "machine"
    )
    return by_classifier.applyInArrow(fit, "machine int, weights array<float>")


def fit_linear_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], cost: float
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Each vector is a sparse (feature indices, values) pair with unit L2 norm.
    """
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(labels))
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            features, values = vectors[row]
            gradient = (
                labels[row] * (weights[features] @ values) - 1 + ridge * duals[row]
            )
            if step := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += step
                weights[features] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Return lowercased UTF-8 bytes with non-ASCII non-letters replaced by spaces."""
    lowered = pc.utf8_lower(texts)
    return pc.replace_substring_regex(lowered, r"[^\x00-\x7F\pL\pM]", " ").cast(
        pa.binary()
    )


def _ngram_vector(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-grams and the square roots of their relative frequencies (unit L2 norm)."""
    padded = b" %b " % b" ".join(text.translate(_ASCII_NON_LETTERS_TO_SPACES).split())
    ngrams = [np.frombuffer(padded, np.uint8).astype(np.uint32)]
    for length in range(1, _MAX_NGRAM_SIZE):
        ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][length:])
    hashed = np.concatenate(ngrams) * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
    features, counts = np.unique(hashed, return_counts=True)
    return features, np.sqrt(counts / len(hashed), dtype=np.float32)


def _with_features(batches: Batches) -> Batches:
    for batch in batches:
        features, values = zip(
            *(_ngram_vector(t.as_py()) for t in _normalise_texts(batch["text"]))
        )
        rows = batch.drop_columns("text").append_column(
            "features", to_lists(features, np.int32)
        )
        yield rows.append_column("values", to_lists(values, np.float32))


def _predict_languages(batches: Batches, model: LanguageModel) -> Batches:
    def predict(text: pa.BinaryScalar, has_letter: bool) -> tuple[str, str, float]:
        if not (has_letter and model.languages):
            return UNDETERMINED, UNDETERMINED, 0.0
        features, values = _ngram_vector(text.as_py())
        margins = (values @ model.weights.take(features, axis=0)).tolist()
        family, family_confidence = model.families.winner(margins)
        language, language_confidence = model.languages[family].winner(margins)
        return language, family, family_confidence * language_confidence

    for batch in batches:
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_pylist()
        predictions = zip(*map(predict, _normalise_texts(batch["text"]), has_letter))
        columns = dict(
            zip(("lang_pred", "family", "score"), map(pa.array, predictions))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})
