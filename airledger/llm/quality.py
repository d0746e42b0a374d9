"""An interpretable quality classifier: a sparse rule ensemble over text statistics.

As in RuleFit (Friedman and Popescu, 2008), every path from the root of a shallow tree is a
candidate rule, and a lasso logistic regression selects a small subset. Their weighted sum compiles
to a Spark expression, so scoring a corpus needs neither a Python UDF nor a shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.documents import select_id_and_text, text_or_empty
from airledger.llm.scratch import working_tables


def _char_ratio_sql(char_class: str) -> str:
    return f"length(regexp_replace(text, r'[^{char_class}]+', '')) / greatest(length(text), 1)"


# Count distinct words per 600-character chunk; otherwise every long text would look repetitive.
_DISTINCT_WORDS_SQL = (
    r"aggregate(regexp_extract_all(text, r'(?s).{1,600}\S*', 0), 0,"
    r" (n, stretch) -> n + size(array_except(split(stretch, r'\s'), array(''))))"
)

# Language-independent SQL expressions over ``text``, ``n_words`` and the non-empty ``lines``.
STATISTICS = {
    "n_words": "n_words",
    "chars_per_word": "length(text) / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(size(lines), 1)",
    "distinct_word_share": f"{_DISTINCT_WORDS_SQL} / greatest(n_words, 1)",
    "distinct_line_share": "size(array_distinct(lines)) / greatest(size(lines), 1)",
    "capital_share": _char_ratio_sql(r"\p{Lu}"),
    "digit_share": _char_ratio_sql(r"\p{N}"),
    "punctuation_share": _char_ratio_sql(".,;:"),
    "symbol_share": _char_ratio_sql(r"\p{S}!?#%&*@_/\\"),
}

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)

_LASSO_STEPS = 1_000
_RELAXATION = 0.1

# Log-odds magnitude used when the training data contains only one class.
_MAX_LOG_ODDS = 20.0


class Condition(NamedTuple):
    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def statistics(self) -> list[str]:
        """Return the sorted names of the statistics used by the rules."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def log_odds_sql(self) -> str:
        """Return the log-odds as Spark SQL, with rules ordered by descending absolute weight."""
        rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        terms = [f"if({_rule_to_sql(rule)}, {weight!r}D, 0D)" for rule, weight in rules]
        return "\n + ".join([f"{self.intercept!r}D", *terms])

    def score(self) -> Column:
        """Return a column with the predicted probability of good quality."""
        return 1 / (1 + F.exp(-F.expr(self.log_odds_sql())))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 4,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` (0 or 1) from full texts joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by the hash of their id. Other label
    values, null ids and duplicate rows are ignored. If only one class is present, the model always
    predicts that class. With no examples, it always predicts 1.
    """
    with working_tables(docs.sparkSession, "quality") as store:
        examples = store(_sample_training_examples(docs, labels, max_examples))
        num_pos, num_neg = examples.agg(
            *(F.count_if(F.col("label") == n) for n in (1, 0))
        ).first()
        if not (num_pos and num_neg):
            return RuleEnsemble(-_MAX_LOG_ODDS if num_neg else _MAX_LOG_ODDS, {})

        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, maxBins=1_024, seed=0
        )
        features = array_to_vector(F.array(*STATISTICS)).alias("features")
        forest = forest.fit(examples.select("label", features))
        rules = sorted(
            {
                rule
                for tree in forest.trees
                for rule in extract_tree_rules(tree.toDebugString)
            }
        )

        def fit_weights(sample: pa.Table) -> pa.Table:
            return pa.table({"weights": [_fit_rule_weights(sample, rules, penalty)]})

        weights_df = examples.groupBy().applyInArrow(
            fit_weights, "weights array<double>"
        )
        intercept, *weights = weights_df.first().weights
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row as a ``document`` struct with its ``score``, treating null text as empty."""
    stats_df = compute_text_statistics(docs, model.statistics())
    return stats_df.select("document", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all input columns."""
    return (
        score_quality(docs, model)
        .filter(F.col("score") >= threshold)
        .select("document.*")
    )


def compute_text_statistics(
    docs: DataFrame, names: Iterable[str] = tuple(STATISTICS)
) -> DataFrame:
    """Return each row as a ``document`` struct with the named statistics of its full text."""
    text = text_or_empty(docs)
    split_df = docs.select(
        F.struct(docs["*"]).alias("document"),
        text.alias("text"),
        F.size(F.array_remove(F.split(text, r"\s"), "")).alias("n_words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
    )
    columns = [F.expr(STATISTICS[name]).cast("double").alias(name) for name in names]
    # Use inline because a plain projection would recompute the statistics per filter condition.
    return split_df.select(
        "document", *([F.inline(F.array(F.struct(*columns)))] if columns else [])
    )


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Parse a Spark ML tree's debug string and yield the rule for each root-to-node path."""
    names, path = list(STATISTICS), {}
    for indent, feature, comparison, bound in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(names[int(feature)], comparison, float(bound))
        # Keep the deepest condition per statistic and operator, since it has the tightest bound.
        yield tuple(
            sorted({condition[:2]: condition for condition in path.values()}.values())
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = select_id_and_text(docs)
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("label"))
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .join(texts, "doc_id", "semi")
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    stats_df = compute_text_statistics(
        texts.join(F.broadcast(sampled_labels), "doc_id")
    )
    examples = stats_df.select(
        "document.doc_id", "document.label", *STATISTICS
    ).distinct()
    return (
        examples.orderBy(F.xxhash64(*examples.columns))
        .limit(max_examples)
        .drop("doc_id")
    )


def _fit_rule_weights(
    sample: pa.Table, rules: Sequence[Rule], penalty: float
) -> np.ndarray:
    """Fit a relaxed lasso and return the intercept followed by each rule's weight."""
    # Deduplicate rules that match the same examples: prefer the shortest, then the widest margin.
    candidates = {}
    for index, rule in enumerate(rules):
        margins = _compute_rule_margins(sample, rule)
        key, priority = (margins > 0).tobytes(), (
            -len(rule),
            np.abs(margins).min(),
            index,
        )
        candidates[key] = max(candidates.get(key, priority), priority)
    rule_idx = np.array([index for _, _, index in candidates.values()], int)

    # Collapse examples with the same label and rule matches into one weighted row.
    rule_masks = (np.frombuffer(key, bool) for key in candidates)
    indicators = np.column_stack([sample["label"].to_numpy() == 1, *rule_masks])
    patterns, counts = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_counts=True
    )
    patterns = np.unpackbits(patterns, axis=1, count=indicators.shape[1])
    # Scale down longer rules to penalise them more; otherwise a spurious condition could win.
    scales = np.array([len(rule) ** -0.5 for rule in rules])
    features = patterns[:, 1:] * scales[rule_idx]
    labels = patterns[:, 0]
    row_weights = counts / sum(counts)

    # The first fit selects rules. The second reduces shrinkage, which weakens score separation.
    selected = fit_lasso(features, labels, row_weights, penalty)[1] != 0
    weights = np.zeros(len(rules))
    relaxed_penalty = penalty * _RELAXATION
    intercept, weights[rule_idx[selected]] = fit_lasso(
        features[:, selected], labels, row_weights, relaxed_penalty
    )
    return np.append(intercept, weights * scales)


def _compute_rule_margins(sample: pa.Table, rule: Rule) -> np.ndarray:
    """Return each example's margin in standard deviations; negative values violate the rule."""

    def compute_margin(name: str, comparison: str, bound: float) -> np.ndarray:
        values = sample[name].to_numpy()
        return (values - bound if comparison == ">" else bound - values) / values.std()

    return np.min([compute_margin(*condition) for condition in rule], axis=0)


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, row_weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L1-penalised logistic regression on weighted rows; return ``(intercept, weights)``.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009).
    """
    means = row_weights @ features
    design = np.column_stack((np.ones(len(labels)), features - means))
    step_size = 4 / np.linalg.eigvalsh(design.T @ (design * row_weights[:, None]))[-1]
    shrinkage = np.append(0, np.full(len(means), step_size * penalty))
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        errors = (1 + np.tanh(design @ lookahead / 2)) / 2 - labels
        updated = lookahead - step_size * (row_weights * errors) @ design
        weights, previous = (
            np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0),
            weights,
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return weights[0] - means @ weights[1:], weights[1:]


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(
        f"{name} {comparison} {bound!r}D" for name, comparison, bound in rule
    )
