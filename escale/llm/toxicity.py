"""Multi-label toxicity classification with a chain of logistic regression models.

Each classifier uses the presence of discriminative words and the probabilities of all earlier
categories as features. It is trained on out-of-fold probabilities, from models that excluded the
document from both fitting and feature selection. Its weights therefore reflect how reliable the
earlier classifiers are on unseen text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, xxhash64

from escale.functions.literals import (
    array,
    literal,
    literals,
    map_lookup,
    is_in,
    record,
)
from escale.llm.batches import (
    VALID_TEXT_BYTES,
    Words,
    to_list_array,
    with_arrow_columns,
)
from escale.llm.joins import prepare_join_side, materialize
from escale.operators.frames import (
    aggregate,
    with_columns_evaluated_once,
    top_n_per_group,
    with_columns,
)
from escale.sources.workspace import checkpoint

# Keywords that assign a category to toxic text, for corpora with only a binary toxicity label.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Critical value at p = 0.001 for the G-test of independence between a word and a category.
_MIN_G_STATISTIC = 10.83
_EXAMPLES_PER_TASK = 50_000
_EMPTY_ML_METADATA = {"ml_attr": {}}


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category. `earlier` holds the weights of upstream probabilities."""

    category: str
    intercept: float
    words: Mapping[str, float]
    earlier: Mapping[str, float]

    def probability_sql(self) -> str:
        """Return SQL for the probability, given distinct `words` and the earlier probabilities."""
        weight = f"coalesce({map_lookup('w', self.words, 'double')}, 0D)"
        terms = [
            f"aggregate(words, {literal(self.intercept)}, (total, w) -> total + {weight})",
            *(f"{literal(weight)} * p_{name}" for name, weight in self.earlier.items()),
        ]
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


@dataclass(frozen=True)
class ClassifierChain:
    """The fitted category classifiers, in prediction order."""

    links: Sequence[CategoryClassifier]

    def with_probabilities(self, docs: DataFrame) -> DataFrame:
        """Add `p_<category>` for each category. Text with no words gets baseline probabilities."""
        classifiers = self.links
        vocabulary = sorted({word for clf in classifiers for word in clf.words})
        vocabulary_array = pa.array(vocabulary, pa.large_binary())
        weights = np.array(
            [[clf.words.get(word, 0.0) for word in vocabulary] for clf in classifiers]
        )

        def predict(texts: pa.Array) -> dict:
            words = Words.of(texts)
            feature_ids = (
                pc.index_in(words.vocabulary, vocabulary_array)
                .fill_null(-1)
                .to_numpy()[words.ids]
            )
            in_vocab = np.flatnonzero(feature_ids >= 0)
            feature_doc_keys = np.unique(
                feature_ids[in_vocab].astype(np.int64) * len(texts)
                + words.owners[in_vocab]
            )
            feature_ids, doc_indices = np.divmod(feature_doc_keys, len(texts))
            probabilities = {}
            for clf, word_weights in zip(classifiers, weights):
                log_odds = clf.intercept + np.bincount(
                    doc_indices, word_weights[feature_ids], len(texts)
                )
                log_odds += sum(
                    weight * probabilities[f"p_{name}"]
                    for name, weight in clf.earlier.items()
                )
                probabilities[f"p_{clf.category}"] = np.exp(-np.logaddexp(0, -log_odds))
            return probabilities

        schema = ", ".join(f"p_{clf.category} double" for clf in classifiers)
        return with_arrow_columns(docs, VALID_TEXT_BYTES, predict, schema)


def _distinct_words(texts: pa.Array) -> dict:
    words = Words.of(texts)
    doc_indices, word_ids, _ = words.distinct()
    tokens = words.vocabulary.cast(pa.string()).take(word_ids)
    return {
        "words": to_list_array(
            tokens, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        )
    }


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash; return their labels and distinct `words`.

    Labels with a null id or no matching document are ignored. Duplicate documents are kept.
    """
    matched_labels = labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), *labels.columns).limit(
        max_examples
    )
    labelled = docs.select("doc_id", "text").join(
        prepare_join_side(sampled_labels), "doc_id"
    )
    examples = with_arrow_columns(
        labelled, VALID_TEXT_BYTES, _distinct_words, "words array<string>"
    )
    return materialize(examples.drop("text"))


def with_weak_categories(
    examples: DataFrame,
    label: str = "toxic",
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Add a weak label per category, positive for toxic examples containing any of its keywords."""
    categories = {
        name: f"{label} * int(arrays_overlap(words, array({literals(words)})))"
        for name, words in keywords.items()
    }
    return with_columns(examples, **categories)


def _g_statistic(cells: Sequence[str]) -> str:
    """Return SQL for the G statistic of a 2x2 contingency table given in row-major order."""

    def entropy_term(*counts: str) -> str:
        total = f"double({' + '.join(counts)})"
        return f"if({total} > 0, {total} * ln({total}), 0D)"

    a, b, c, d = cells
    added_terms = [*map(entropy_term, cells), entropy_term(*cells)]
    marginal_terms = [entropy_term(*pair) for pair in ((a, b), (c, d), (a, c), (b, d))]
    return f"2 * ({' + '.join(added_terms)} - {' - '.join(marginal_terms)})"


def _count_labels_by_fold(
    rows: DataFrame, by: list[str], categories: Sequence[str], n_folds: int
) -> DataFrame:
    """Count positives and negatives per category, holding out each fold in turn.

    Fold `n_folds` is empty, so holding it out gives the counts over all rows.
    """
    counts = {
        f"n_{name}_{label}_{fold}": f"count_if({name} = {label} AND fold = {fold})"
        for name in categories
        for label in (0, 1)
        for fold in range(n_folds)
    }

    def train_count_sql(name: str, label: int, held_out_fold: int) -> str:
        return " + ".join(
            f"n_{name}_{label}_{f}" for f in range(n_folds) if f != held_out_fold
        )

    split_counts = array(
        record(
            category=literal(name),
            left_out=str(fold),
            positives=train_count_sql(name, 1, fold),
            negatives=train_count_sql(name, 0, fold),
        )
        for name in categories
        for fold in range(n_folds + 1)
    )
    return aggregate(rows, by, **counts).selectExpr(*by, f"inline({split_counts})")


def _select_discriminative_words(
    examples: DataFrame,
    label_counts: list,
    categories: Sequence[str],
    n_folds: int,
    max_words: int,
) -> dict[tuple[str, int], list[str]]:
    """Select the words most over-represented among positives, per category and held-out fold."""
    occurrences = examples.select("fold", *categories, explode("words").alias("word"))

    def total_sql(column: str) -> str:
        values = {f"{row.category} {row.left_out}": row[column] for row in label_counts}
        return map_lookup("concat(category, ' ', left_out)", values, "bigint")

    contingency_tables = with_columns(
        _count_labels_by_fold(occurrences, ["word"], categories, n_folds).filter(
            "positives > 1"
        ),
        other_positives=f"{total_sql('positives')} - positives",
        other_negatives=f"{total_sql('negatives')} - negatives",
    )
    cells = ["positives", "negatives", "other_positives", "other_negatives"]
    candidates = with_columns_evaluated_once(contingency_tables, *cells).filter(
        "positives * other_negatives > negatives * other_positives"
    )
    scored = with_columns_evaluated_once(
        with_columns(candidates, evidence=_g_statistic(cells)), "evidence"
    )
    significant = scored.filter(f"evidence >= {_MIN_G_STATISTIC}")
    top_words = top_n_per_group(
        significant, ["category", "left_out"], "evidence DESC, word", max_words
    )
    vocabularies = aggregate(
        top_words, ["category", "left_out"], words="sort_array(collect_list(word))"
    )
    return {(row.category, row.left_out): row.words for row in vocabularies.collect()}


def _fit_link(
    examples: DataFrame, total, words: list[str], earlier: Sequence[str], penalty: float
) -> CategoryClassifier:
    """Fit a classifier for the category in label-count row `total`, excluding its held-out fold."""
    if not (total.positives and total.negatives and (words or earlier)):
        return CategoryClassifier(
            total.category,
            math.log((total.positives + 0.5) / (total.negatives + 1)),
            {},
            {},
        )
    train_df = examples.filter(
        f"fold != {total.left_out} AND {total.category} IN (0, 1)"
    )
    input_cols = [f"p_{name}" for name in earlier]
    if words:
        vectorizer = CountVectorizerModel.from_vocabulary(
            words, "words", "presence", binary=True
        )
        train_df = vectorizer.transform(train_df)
        input_cols = ["presence", *input_cols]
    estimator = LogisticRegression(
        labelCol=total.category,
        regParam=penalty / (total.positives + total.negatives),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        train_df
    )
    # Each iteration runs a job that serialises the input plan, so keep the vocabulary out of it.
    features_df = assembled.select(
        total.category, col("features").alias("features", metadata=_EMPTY_ML_METADATA)
    )
    model = estimator.fit(checkpoint(features_df))
    weights = model.coefficients.toArray().tolist()
    return CategoryClassifier(
        total.category,
        model.intercept,
        dict(zip(words, weights)),
        dict(zip(earlier, weights[len(words) :])),
    )


def fit(
    examples: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    max_words: int = 500,
    penalty: float = 0.03,
) -> ClassifierChain:
    """Train one classifier per category, in order, on rows with `words` and labels of 0 or 1.

    Each classifier uses at most `max_words` word features with an L2 `penalty`, and skips examples
    whose label for its category is null. Texts with the same words share a fold, so duplicates do
    not leak labels. A category with no positives or no negatives predicts its smoothed base rate,
    which is 1/3 if it has neither.
    """
    if n_folds < 2:
        raise ValueError("out-of-fold probabilities need at least two folds")
    examples = examples.selectExpr(
        "words",
        *(f"int({name}) AS {name}" for name in categories),
        f"int(pmod(aggregate(words, 0L, (h, w) -> h ^ xxhash64(w)), {n_folds})) AS fold",
    )
    label_counts = _count_labels_by_fold(examples, [], categories, n_folds).collect()
    vocabularies = _select_discriminative_words(
        examples, label_counts, categories, n_folds, max_words
    )
    in_vocab = is_in("w", sorted({""}.union(*vocabularies.values())))
    examples = materialize(
        with_columns(examples, words=f"filter(words, w -> {in_vocab})")
    )
    examples = examples.coalesce(examples.count() // _EXAMPLES_PER_TASK + 1)

    classifiers = []
    for position, name in enumerate(categories):
        is_last = position == len(categories) - 1
        splits = [
            row
            for row in label_counts
            if row.category == name and (row.left_out == n_folds or not is_last)
        ]
        earlier = categories[:position]
        # The optimiser runs in driver memory, so fit the models sequentially.
        *fold_models, final_model = (
            _fit_link(
                examples,
                split,
                vocabularies.get((name, split.left_out), []),
                earlier,
                penalty,
            )
            for split in splits
        )
        classifiers.append(final_model)
        if fold_models:
            branches = (
                f"WHEN {fold} THEN {clf.probability_sql()}"
                for fold, clf in enumerate(fold_models)
            )
            out_of_fold = {f"p_{name}": f"CASE fold {' '.join(branches)} END"}
            examples = materialize(with_columns(examples, **out_of_fold))
    return ClassifierChain(classifiers)
